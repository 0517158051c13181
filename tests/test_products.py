"""Largest products, films liked together and changed offers against plain computations on rows made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pytest

from cinetaste.operators import products
from cinetaste.operators.community import community_films
from cinetaste.plans import details, state
from compare import data_dir


@pytest.mark.parametrize("block_cells,at_once", [(1_000_000, 4_000_000), (60, 50)])
def test_best_products_equal_a_dense_product(spark, block_cells, at_once):
    rng = np.random.default_rng(3)
    a, b = (rng.integers(1, 4, s) * (rng.random(s) < .2) / 4 for s in [(30, 25), (25, 40)])
    a[:, 0] = 0.5  # one term in every row
    barred = [(i, i) for i in range(30)] + [(99, 1), (1, 99)]
    left = spark.createDataFrame([(int(i), int(t), float(a[i, t])) for i, t in zip(*a.nonzero())], "row long, term long, value double")
    right = spark.createDataFrame([(int(t), int(j), float(b[t, j])) for t, j in zip(*b.nonzero())], "term long, col long, value double")
    out = products.best_products(left, right, spark.createDataFrame(barred, "row long, col long"), 5, block_cells, at_once)
    want = set()
    for i, row in enumerate(np.round(a @ b, 9)):
        best = sorted((-v, j) for j, v in enumerate(row) if v > 0 and i != j)[:5]
        want |= {(i, j, -v, n + 1) for n, (v, j) in enumerate(best)}
    found = [(r.row, r.col, r.value, r["rank"]) for r in out.collect()]
    assert set(found) == want and len(found) == len(want)


def test_rows_that_share_few_terms_cost_no_more_than_their_products():
    """100,000 rows against as many columns, each pair of neighbours with one term: all pairs would take minutes."""
    n = 100_000
    ids = np.arange(n)
    left = pd.DataFrame({"row": np.append(ids, 5), "term": np.append(ids // 2, 4), "value": np.append(np.ones(n), np.nan)})
    began = time.process_time()
    found = products._best_of_block(left, pd.DataFrame({"term": ids // 2, "col": ids, "value": np.full(n, .5)}), 1, products.AT_ONCE)
    assert time.process_time() - began < 10
    want = pd.DataFrame({"row": ids, "col": ids // 2 * 2, "value": .5})
    want.loc[5, "col"] = 5  # the pair 5, 4 is barred
    pd.testing.assert_frame_equal(found.sort_values("row", ignore_index=True), want)


def test_products_of_nothing_are_empty(spark):
    left, right = spark.createDataFrame([], "row long, term long, value double"), spark.createDataFrame([(1, 1, 1.0)], "term long, col long, value double")
    assert products.best_products(left, right, spark.createDataFrame([], "row long, col long"), 5).isEmpty()


@pytest.mark.parametrize("paired_likes", [0, 4, 500])
def test_likes_count_alike_whoever_has_many(spark, paired_likes):
    rng = np.random.default_rng(5)
    likes = {(int(u), int(f)) for u, f in zip(rng.integers(1, 12, 60), rng.integers(1, 20, 60))} | {(50, f) for f in range(1, 20)}
    seen = likes | {(1, 19), (2, 18)}
    places = {f: 20 - f for f in range(1, 20)}
    out = community_films(*(spark.createDataFrame(sorted(x), "user_id long, film_id long") for x in [likes, seen]),
                          spark.createDataFrame(list(places.items()), "film_id long, rank long"),
                          spark.createDataFrame([(f,) for f in range(2, 20)], "film_id long"), 3, paired_likes)
    fans = {f: {u for u, g in likes if g == f} for f in places}
    want = set()
    for u in {u for u, _ in likes}:
        mine = [f for v, f in likes if v == u]
        score = {g: round(sum(len(fans[f] & fans[g]) / len(fans[f]) for f in mine) / len(mine), 9) for g in range(2, 20) if (u, g) not in seen}
        best = sorted((-s, places[g], g) for g, s in score.items() if s > 0)[:3]
        want |= {(u, g, n + 1, -s) for n, (s, _, g) in enumerate(best)}
    assert {tuple(r) for r in out.collect()} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_changed_offers_equal_a_plain_comparison(spark, folder):
    base = data_dir(folder)
    docs = {}
    for r in spark.read.parquet(f"{base}/film_details.parquet").select("film_id", "fetched_at", "fetch_id", "watch_providers").collect():
        docs.setdefault(r.film_id, []).append((r.fetched_at, r.fetch_id, r.watch_providers))
    country = {r.user_id: r.country for r in state.resolve_locales(spark, base).collect()}
    subscribed = {(r.user_id, r.provider_id) for r in state.current_subscriptions(spark, base).collect()}

    def ids(doc, land):
        offer = (doc[2] or {}).get(land)
        return {p.provider_id for p in (offer.flatrate or []) if p.provider_id is not None} if offer else set()

    want = set()
    for r in state.current_watchlist(spark, base).collect():
        last = sorted(docs.get(r.film_id, []), key=lambda d: d[:2])[-2:]
        if len(last) == 2:
            old, new = (ids(d, country[r.user_id]) for d in last)
            want |= {(r.user_id, r.film_id, p, "added" if p in new else "removed", (r.user_id, p) in subscribed) for p in old ^ new}
    found = details.watchlist_offer_changes(spark, base).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert want or folder != "sf0.01"
