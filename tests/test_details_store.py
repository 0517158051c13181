"""Stored film details: a later run replaces rows of films with newer documents and computes nothing else."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinetaste.operators.details import latest_documents, normalize_details
from cinetaste.plans import details as jobs
from cinetaste.sources.catalog import read_table
from cinetaste.sources.versions import Versions
from compare import data_dir


def test_newer_documents_replace_stored_rows(spark, tmp_path):
    docs = read_table(spark, data_dir("sf0.01"), "film_details")
    base, root = str(tmp_path / "catalog"), str(tmp_path / "out")
    docs.where("fetch_id % 4 <> 0").write.parquet(f"{base}/film_details.parquet")
    first = jobs.film_details_load(spark, base, root)
    n = first.count()
    docs.where("fetch_id % 4 = 0").write.mode("append").parquet(f"{base}/film_details.parquet")
    later = jobs.film_details_load(spark.newSession(), base, root)
    want = normalize_details(latest_documents(docs))
    rows = {tuple(map(str, r)) for r in later.collect()}
    assert later.columns == want.columns and rows == {tuple(map(str, r)) for r in want.collect()} and later.count() == want.count()
    tables = Versions(spark, base, root)
    version = tables.current("film-details")
    due = latest_documents(docs).where(F.col("fetch_id") % 4 == 0).count()
    assert [d.count() for d in tables.read(version)] == [n, due] and due
    jobs.film_details_load(spark, base, root)
    assert tables.current("film-details").number == version.number


def test_backfill_adds_to_the_stored_details(spark, tmp_path):
    base, root = data_dir("sf0.001"), str(tmp_path)
    filled = {r.film_id for r in jobs.backfill_details(spark, base, out_root=root).where("filled").collect()}
    assert {r.film_id for r in jobs.stored_film_details(spark, base, root).collect()} == filled and filled
    everything = jobs.film_details_load(spark, base, root)
    assert everything.count() == jobs.latest(spark, base).count() >= len(filled)
