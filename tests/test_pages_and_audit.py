"""Watchlist pages, catalog rules, display dates and histogram edges on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinetaste.operators import catalog as CT
from cinetaste.operators import details as DT
from cinetaste.plans import catalog as jobs
from cinetaste.plans import details, state
from cinetaste.sources.versions import Versions
from compare import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_watchlist_pages_equal_a_plain_lookup(spark, folder):
    base = data_dir(folder)
    docs = {r.film_id: r for r in details.latest(spark, base).collect()}
    cards = {r.film_id: r.runtime_text for r in details.film_cards(spark, base).collect()}
    trailers = {r.film_id: r.key for r in details.best_trailer(spark, base).collect()}
    country = {r.user_id: r.country for r in state.resolve_locales(spark, base).collect()}
    subscribed = {(r.user_id, r.provider_id) for r in state.current_subscriptions(spark, base).collect()}
    expected = set()
    for r in state.current_watchlist(spark, base).collect():
        offer = (docs[r.film_id].watch_providers or {}).get(country[r.user_id]) if r.film_id in docs else None
        ids = sorted({p.provider_id for p in (offer.flatrate or []) if p.provider_id is not None}) if offer else []
        expected.add((r.user_id, r.film_id, r.position, cards.get(r.film_id), trailers.get(r.film_id), offer.link if offer else None,
                      tuple(ids), any((r.user_id, i) in subscribed for i in ids)))
    found = details.watchlist_page_build(spark, base).collect()
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in found} == expected and len(found) == len(expected)


def test_dates_of_a_catalog(spark):
    good = ["2004", "2004-02", "2004-02-29", "0001-01-01"]
    bad = ["", "TBA", "0000-00-00", "19?5", "99", "2003-02-29", "2004-13", "2004-1-1", "2004-01-01 ", "2004\n", "0000"]
    df = spark.createDataFrame([(s,) for s in [*good, *bad, None]], "s string")
    assert {r.s for r in df.where(CT.real_date(F.col("s"))).collect()} == set(good)
    assert {r.s for r in df.where(~CT.real_date(F.col("s"))).collect()} == set(bad)


def test_broken_rows_are_kept_aside(spark, tmp_path):
    base = data_dir("sf0.001")
    found = jobs.catalog_audit(spark, base, str(tmp_path)).collect()
    tables = Versions(spark, base, str(tmp_path))
    aside = tables.read(tables.current("quarantine"))[0]
    assert len(found) == 10 and sum(r.failed for r in found) == aside.count() > 0
    row = aside.where("rule = 'unknown_genre'").select(F.get_json_object("row", "$.genre_id").cast("int").alias("g")).first()
    assert spark.read.parquet(f"{base}/genres.parquet").where(F.col("genre_id") == row.g).isEmpty()


def test_a_time_or_a_year_alone_is_no_regional_date(spark):
    kind = "film_id int, release_date string, release_dates array<struct<iso_3166_1:string,release_dates:array<struct<type:int,release_date:string,certification:string>>>>"
    rows = [(i, "2001-05-06", [("CH", [(3, s, None)])]) for i, s in enumerate(["12:30", "2004", "2004-02-30", "2004-02-03T10:00:00.000Z"])]
    found = DT.regional_release_date(spark.createDataFrame(rows, kind)).orderBy("film_id").collect()
    assert [r.display_date for r in found] == ["May 6, 2001"] * 3 + ["February 3, 2004"]
