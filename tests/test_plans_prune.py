"""What jobs read and write: pruned scans, pushed filters, side tables and exact order statistics."""

from __future__ import annotations

import glob

import numpy as np
from pyspark.sql import functions as F

from cinetaste.operators.ordering import exact_percentiles
from cinetaste.plans import state
from compare import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ratings_filter_actions_at_the_scan(spark):
    plan = plan_of(state.current_ratings(spark, data_dir("sf0.001")))
    assert "In(action, [mark_watched,rate])" in plan or "In(action, [rate,mark_watched])" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_locales_write_the_settings_lists(spark, tmp_path):
    state.resolve_locales(spark, data_dir("sf0.001"), str(tmp_path))
    (path,) = glob.glob(f"{tmp_path}/*/locale_names")
    got = [tuple(r) for r in spark.read.parquet(path).collect()]
    assert got and got == sorted(set(got))


def test_percentiles_with_mostly_equal_values(spark):
    values = [5.0] * 900 + [float(i) for i in range(100)]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 1.5), ("b", 4.0), ("b", None)], "g string, v double")
    probs = {"low": 0.03, "median": 0.5, "high": 0.973}
    rows = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    for name, p in probs.items():
        assert np.isclose(rows["a"][name], np.quantile(values, p))
        assert np.isclose(rows["b"][name], np.quantile([1.5, 4.0], p))
    alone = exact_percentiles(df.where(F.col("g") == "a"), [], "v", probs).first()
    assert alone["n"] == 1000 and np.isclose(alone["high"], np.quantile(values, 0.973))
