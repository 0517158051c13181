"""The stored catalog: values and statuses, what a second run writes, and what a later session finds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinetaste.operators import catalog as CT
from cinetaste.plans import catalog as jobs
from cinetaste.sources.versions import Versions
from compare import assert_same, data_dir

FILM = "film_id long, title string, original_language string, release_date string, runtime int, vote_average double, vote_count long, popularity double"
NAN = float("nan")


def test_statuses_compare_nulls_and_nan_as_values(spark):
    films = spark.createDataFrame([
        (1, "A", None, "x", 1, NAN, 2, 3.0), (2, "A", "en", "x", 1, 1.0, 2, 3.0), (3, "a", "en", "x", 1, 1.0, 2, 3.0), (4, "D", "en", "x", 1, 1.0, 2, 3.0)], FILM)
    docs = spark.createDataFrame([
        (1, "A", None, "x", 1, NAN, 2, 3.0), (2, "A", "en", "x", None, 1.0, 2, 3.0), (3, "A", "en", "x", 1, 1.0, 2, 3.0), (5, None, None, None, None, None, None, None)], FILM)
    rows = {r.film_id: r for r in CT.refreshed(films, docs).collect()}
    assert {i: r.status for i, r in rows.items()} == {1: "unchanged", 2: "changed", 3: "changed", 4: "unchanged", 5: "new"}
    assert rows[2].runtime is None and rows[3].title == "A" and rows[4].title == "D"
    again = CT.refreshed(CT.refreshed(films, docs), docs)
    assert again.where("status <> 'unchanged'").isEmpty() and again.count() == 5


def folders(root) -> set[str]:
    return {os.path.join(d, f) for d, _, files in os.walk(root) for f in files}


def test_second_run_writes_nothing_and_a_change_writes_one_row(spark, tmp_path):
    base = data_dir("sf0.001")
    first = jobs.catalog_refresh(spark, base, str(tmp_path))
    assert_same(first, base, jobs.CATALOG_REFRESH_SQL)
    written = folders(tmp_path)
    # A later session has no memory of the first one; it finds the tables by their folder alone.
    onward = jobs.catalog_refresh(spark.newSession(), base, str(tmp_path), onward=True)
    assert onward.where("status <> 'unchanged'").isEmpty() and folders(tmp_path) == written
    assert_same(jobs.catalog_refresh(spark, base, str(tmp_path)), base, jobs.CATALOG_REFRESH_SQL)
    assert folders(tmp_path) == written

    tables = Versions(spark, base, str(tmp_path))
    stored, version = jobs.stored_catalog(spark, base, str(tmp_path)), tables.current("catalog")
    one = stored.orderBy("film_id").limit(1).withColumn("title", F.lit("Another title"))
    tables.publish("catalog", [*version.folders, tables.write("catalog", one)], after=version)
    assert jobs.stored_catalog(spark, base, str(tmp_path)).where("title = 'Another title'").count() == 1
    jobs.catalog_refresh(spark, base, str(tmp_path))
    last = tables.current("catalog")
    assert last.number == 3 and [d.count() for d in tables.read(last)][1:] == [1, 1]
    assert jobs.stored_catalog(spark, base, str(tmp_path)).exceptAll(stored).isEmpty()


def test_a_version_is_published_once(spark, tmp_path):
    tables = Versions(spark, "somewhere", str(tmp_path))
    assert tables.current("t") is None
    tables.publish("t", [tables.write("t", spark.range(3))], {"width": 2})
    assert tables.current("t").facts == {"width": 2}
    with pytest.raises(RuntimeError, match="another run"):
        tables.publish("t", [])
