"""The distributed truncated SVD against NumPy on the same small matrices."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from cinetaste.operators import features as FE
from cinetaste.operators.svd import _Blocks, truncated_svd
from cinetaste.plans.common import catalog
from compare import data_dir


def _dense(df, row, col, value):
    rows = df.select(row, col, value).collect()
    r_ids = sorted({r[0] for r in rows})
    c_ids = sorted({r[1] for r in rows})
    ri = {v: i for i, v in enumerate(r_ids)}
    ci = {v: i for i, v in enumerate(c_ids)}
    m = np.zeros((len(r_ids), len(c_ids)))
    for r in rows:
        m[ri[r[0]], ci[r[1]]] += r[2]
    return m, r_ids


def _check(fit, m, r_ids, k):
    s = np.linalg.svd(m, compute_uv=False)
    rank = int((s > s[0] * 1e-6).sum())
    kk = min(k, rank)
    assert fit.k == len(fit.singular_values) <= k
    assert np.allclose(sorted(fit.singular_values, reverse=True)[:kk], s[:kk], rtol=1e-6, atol=1e-8)
    proj = {r["r"]: r["vec"] for r in fit.projected.collect()}
    p = np.array([proj[i] for i in r_ids])
    # X V V^T X^T is the rank-k approximation's Gram matrix; it is sign-free.
    u, sv, _ = np.linalg.svd(m, full_matrices=False)
    ref = (u[:, :kk] * sv[:kk]) @ (u[:, :kk] * sv[:kk]).T
    assert np.allclose(p @ p.T, ref, atol=1e-6)


@pytest.mark.parametrize("exact_side", [0, 3000])
@pytest.mark.parametrize("folder,k", [("sf0.001", 200), ("sf0.001", 5), ("sf0.01", 50)])
def test_keyword_tfidf_svd_matches_numpy(spark, folder, k, exact_side):
    c = catalog(spark, data_dir(folder))
    tfidf = FE.keyword_tfidf(c.films, c.film_keywords)
    m, r_ids = _dense(tfidf, "film_id", "keyword_id", "weight")
    fit = truncated_svd(tfidf, "film_id", "keyword_id", "weight", k=k, exact_side=exact_side)
    if k >= min(m.shape):
        _check(fit, m, r_ids, k)
    else:
        _close(fit, m, k)


def _close(fit, m, k):
    """Every singular value within a thousandth of the largest, and none above the exact one."""
    s = np.sqrt(np.clip(np.linalg.eigvalsh(m.T @ m)[::-1], 0, None))[:k]
    got = np.array(fit.singular_values)
    assert len(got) == k and (np.diff(got) <= 1e-9).all()
    assert np.abs(got - s).max() <= 1e-3 * s[0] and (got <= s * (1 + 1e-9)).all()


@pytest.mark.parametrize("exact_side", [0, 3000])
def test_two_hundred_values_of_a_matrix_of_high_rank(spark, exact_side):
    c = catalog(spark, data_dir("sf0.1"))
    tfidf = FE.keyword_tfidf(c.films, c.film_keywords)
    m, _ = _dense(tfidf, "film_id", "keyword_id", "weight")[:2]
    assert min(m.shape) > 1000
    _close(truncated_svd(tfidf, "film_id", "keyword_id", "weight", k=200, exact_side=exact_side), m, 200)


@pytest.mark.parametrize("exact_side", [0, 3000])
def test_director_incidence_svd_matches_numpy_with_repeated_credits(spark, exact_side):
    c = catalog(spark, data_dir("odd"))
    inc = FE.director_incidence(c.films, c.film_crew)
    m, r_ids = _dense(inc, "film_id", "person_id", "value")
    fit = truncated_svd(inc, "film_id", "person_id", "value", k=200, exact_side=exact_side)
    _check(fit, m, r_ids, 200)


def test_more_columns_than_rows_and_no_rows(spark):
    rng = np.random.default_rng(4)
    cells = [(i, 100 + j, float(rng.normal())) for i in range(12) for j in range(60) if rng.random() < .3]
    df = spark.createDataFrame(cells, "a long, b long, v double")
    m, ids = _dense(df, "a", "b", "v")
    _check(truncated_svd(df, "a", "b", "v", k=20), m, ids, 20)
    assert truncated_svd(df.limit(0), "a", "b", "v").k == 0


def test_products_over_blocks_of_rows_match_numpy(spark):
    rng = np.random.default_rng(6)
    m = (rng.random((90, 40)) < .2) * rng.normal(size=(90, 40))
    v = rng.normal(size=(40, 3))
    x = spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))], "r long, c long, v double")
    vectors = spark.createDataFrame([(j, v[j].tolist()) for j in range(40)], "c long, vec array<double>")
    found = {r["c"]: r["vec"] for r in _Blocks(x).squared(vectors, 2, ((vectors, -1),)).collect()}
    assert np.allclose([found[j] for j in range(40)], 2 * m.T @ m @ v - v)
    assert np.allclose(_Blocks(x).gram(vectors, 3), v.T @ m.T @ m @ v)


def test_flat_spectrum_settles_and_leaves_few_steps_on_disk(spark):
    """One strong direction above many of nearly the same strength: the filters must still tell them apart."""
    rng = np.random.default_rng(8)
    m = (rng.random((400, 150)) < .1) * (1 + .1 * rng.normal(size=(400, 150)))
    df = spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))], "a long, b long, v double")
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(folder.glob("rdd-*"))
    _close(truncated_svd(df, "a", "b", "v", k=10, exact_side=0), m, 10)
    assert len(set(folder.glob("rdd-*")) - before) <= 12


def test_small_matrix_takes_a_few_jobs_and_gives_the_same_as_blocks(spark):
    """Tasks that get the whole matrix take their vectors through all passes of a filter, with no job for each pass."""
    rng = np.random.default_rng(8)
    m = (rng.random((400, 150)) < .1) * (1 + .1 * rng.normal(size=(400, 150)))
    df = spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))], "a long, b long, v double")

    def fitted(**how):
        spark.sparkContext.setJobGroup(f"fit {how}", "a fit")
        fit = truncated_svd(df, "a", "b", "v", k=10, exact_side=0, **how)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit {how}"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        _close(fit, m, 10)
        return fit, jobs

    whole, jobs = fitted()
    assert jobs <= 60
    blocks, more_jobs = fitted(whole_cells=0)
    assert jobs < more_jobs / 2
    assert np.allclose(whole.singular_values, blocks.singular_values, rtol=0, atol=1e-4 * whole.singular_values[0])
