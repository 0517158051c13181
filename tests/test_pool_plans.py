"""Pools and scores at scale: only the few scanned films are looked for in the history and joined by film."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from cinetaste.plans import retrieval
from cinetaste.sources.versions import Versions
from compare import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_is_filtered_before_any_shuffle(spark):
    plan = plan_of(retrieval.candidate_pool(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "rating" in line]
    assert scans and all("film_id" in line.split("PushedFilters")[1] for line in scans)
    assert "WindowGroupLimit" not in plan and "Window [" not in plan


def test_visitors_get_a_stored_list(spark, tmp_path):
    base = data_dir("sf0.001")
    retrieval.cold_start_films(spark, base, out_root=str(tmp_path))
    tables = Versions(spark, base, str(tmp_path))
    rows = tables.read(tables.current("popular-films"))[0].orderBy("position").collect()
    films = spark.read.parquet(f"{base}/films.parquet").where("vote_count >= 50 and poster_path <> ''")
    best = films.orderBy(F.desc_nulls_last("popularity"), "film_id").limit(20).collect()
    assert [r.film_id for r in rows] == [r.film_id for r in best][:len(rows)] and rows
