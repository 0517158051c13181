"""Stored features and models: found by later sessions while the tables stay the same, and applied to new films."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinetaste.operators import features as FE
from cinetaste.plans import features as jobs
from cinetaste.plans.common import catalog
from compare import data_dir


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    base = str(tmp_path_factory.mktemp("catalog") / "tables")
    shutil.copytree(data_dir("sf0.001"), base, ignore=shutil.ignore_patterns("documents*", "pages*", "lineitem*"))
    return base


def test_features_follow_the_tables(spark, tables):
    missing = jobs.feature_verify(spark, tables).collect()
    assert missing and not any(r.exists or r.ok for r in missing)
    first = jobs.build_features(spark, tables)
    assert jobs.latest_build(spark.newSession(), tables).paths == first.paths
    stored = jobs.feature_verify(spark, tables)
    assert {r.artifact for r in stored.where("not ok").collect()} == {"keyword-mood-map", "film-moods"}
    assert jobs.film_feature_build(spark, tables).inputFiles() == first.features.inputFiles()

    paths = first.paths | {"actor_model": first.paths["actor_model"] + "-elsewhere"}
    lost = jobs.verify_features(spark, catalog(spark, tables).films, paths).where("not ok").collect()
    assert [(r.artifact, r.exists) for r in lost] == [("actor_model", False)]


def test_new_films_land_where_the_fit_would_put_them(spark, tables):
    """A document that lists a known film's keywords gives that film's own vector."""
    build = jobs.latest_build(spark, tables) or jobs.build_features(spark, tables)
    model, width = jobs.stored_keyword_model(spark, tables)
    own = catalog(spark, tables).film_keywords.groupBy("film_id").agg(F.collect_list("keyword_id").alias("keyword_ids"))
    found = {r.film_id: r for r in FE.fold_in(own, model, width).collect()}
    fitted = {r.film_id: r.keyword_vec for r in build.features.select("film_id", "keyword_vec").collect()}
    both = set(found) & set(fitted)
    assert len(both) > 20 and all(np.allclose(found[i].vec, fitted[i], rtol=0, atol=1e-9) for i in both)

    a, b = [r.keyword_id for r in model.orderBy("keyword_id").limit(2).collect()]
    docs = spark.createDataFrame([(1, [a, b, b, None, -5]), (2, [b, a, b]), (3, [-5]), (4, []), (5, None)], "film_id long, keyword_ids array<long>")
    rows = {r.film_id: r for r in FE.fold_in(docs, model, width).collect()}
    assert [rows[i].known_keywords for i in range(1, 6)] == [2, 2, 0, 0, 0]
    assert np.allclose(rows[1].vec, rows[2].vec) and all(rows[i].vec == [0.0] * width for i in (3, 4, 5))
    assert jobs.new_film_projection(spark, tables).count() == catalog(spark, tables).film_details.select("film_id").distinct().count()


def test_explained_variance_equals_numpy(spark, tables):
    c = catalog(spark, tables)
    n = c.films.count()
    cells = {"keyword": FE.keyword_tfidf(c.films, c.film_keywords), "director": FE.director_incidence(c.films, c.film_crew),
             "actor": FE.actor_incidence(c.films, c.film_cast)}
    vectors = (jobs.latest_build(spark, tables) or jobs.build_features(spark, tables)).features.toPandas()
    for r in jobs.explained_variance(spark, tables).collect():
        pdf = cells[r.family].toPandas()
        x = pdf.pivot_table(index=pdf.columns[0], columns=pdf.columns[1], values=pdf.columns[2], aggfunc="sum", fill_value=0).to_numpy()
        x = np.vstack([x, np.zeros((n - len(x), x.shape[1]))])
        kept = np.stack(vectors[f"{r.family}_vec"])
        assert (r.terms, r.components) == (x.shape[1], kept.shape[1])
        assert r.explained == pytest.approx(kept.var(axis=0).sum() / x.var(axis=0).sum(), abs=1e-9)
    cells = spark.createDataFrame([], "t long, v double")
    none = FE.kept_variance(cells, "t", "v", spark.createDataFrame([([],)], "vec array<double>"), 1, 0).first()
    assert tuple(none) == (0, 0, 0.0)


def test_a_changed_table_makes_the_set_stale(spark, tables):
    os.utime(os.path.join(tables, "films.parquet"), (1, 1))
    assert jobs.latest_build(spark, tables) is None
