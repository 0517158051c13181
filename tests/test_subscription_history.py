"""Every state of users' subscriptions against a plain replay of each user's events."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cinetaste.operators import ordering
from cinetaste.operators import state as ST
from cinetaste.operators import subscription_history as SH
from cinetaste.plans.common import catalog
from compare import data_dir


def replay(events) -> set[tuple]:
    now: dict[int, set] = {}
    steps: dict[int, int] = {}
    out = set()
    for e in sorted({r.event_id: r for r in events}.values(), key=lambda r: (r.ts, r.event_id)):
        ids = {p for p in e.provider_ids or [] if p is not None}
        have = now.get(e.user_id, set())
        now[e.user_id] = {"set_subscriptions": ids, "toggle_provider": have ^ ids, "reset_settings": set()}[e.action]
        steps[e.user_id] = steps.get(e.user_id, 0) + 1
        country = e.country if e.country is not None and e.action != "reset_settings" else "CH"
        out.add((e.event_id, e.user_id, steps[e.user_id], tuple(sorted(now[e.user_id])), country))
    return out


def check(actions):
    found = SH.subscription_history(ST.effects(actions)).collect()
    expected = replay(actions.where(F.col("action").isin("set_subscriptions", "toggle_provider", "reset_settings")).collect())
    assert {(r.event_id, r.user_id, r.step, tuple(r.provider_ids), r.country) for r in found} == expected
    assert len(found) == len(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_sequential_replay(spark, folder):
    actions = catalog(spark, data_dir(folder)).user_actions
    check(actions.unionAll(actions.where("event_id % 3 = 0")))


def test_example_and_a_user_with_very_many_events(spark, monkeypatch):
    monkeypatch.setattr(SH, "PIECE", 7)
    t = datetime(2025, 1, 1)
    rows = [(1, 1, t, "set_subscriptions", [8, 9], "DE"), (2, 1, t, "toggle_provider", [8], "US"),
            (3, 1, t, "toggle_provider", [3], "FR"), (4, 1, t, "reset_settings", None, None),
            (5, 2, t, "toggle_provider", [4, 4, None], None), (6, 2, t, "set_subscriptions", None, "DE")]
    rows += [(100 + i, 3, t + timedelta(seconds=i), "set_subscriptions" if i % 500 == 450 else "toggle_provider", [i * i % 11, i % 3], "AT")
             for i in range(3000)]
    actions = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp, action string, provider_ids array<int>, country string")
    for c, kind in [("film_id", "long"), ("rating", "int"), ("pref_key", "string"), ("pref_value", "string")]:
        actions = actions.withColumn(c, F.lit(None).cast(kind))
    check(actions)
    check(actions.limit(0))


def test_last_value_is_carried_over_blocks(spark):
    df = spark.range(50).select(F.col("id").alias("pos"), F.when(F.col("id").isin(3, 4, 31), F.col("id")).alias("v")).repartition(4)
    found = ordering.last_before(df, "pos", F.col("v"), "seen", block=6).orderBy("pos").collect()
    assert [r.seen for r in found] == [None] * 3 + [3] + [4] * 27 + [31] * 19
