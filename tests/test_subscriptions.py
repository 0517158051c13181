"""Subscriptions: the two-aggregate fold against a plain sequential replay of each user's events."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinetaste.operators import state as ST
from cinetaste.plans.common import catalog
from compare import data_dir


def replay(events):
    """Apply replace, toggle and reset effects in (ts, event_id) order, starting from an empty set."""
    members: dict[tuple[int, int], str | None] = {}
    for e in sorted(events, key=lambda r: (r.ts, r.event_id)):
        user = e.user_id
        if e.effect == "reset_settings":
            for key in [k for k in members if k[0] == user]:
                del members[key]
        elif e.effect == "replace_subscriptions":
            for key in [k for k in members if k[0] == user]:
                del members[key]
            for p in set(e.provider_ids or []):
                if p is not None:
                    members[(user, p)] = e.country if e.country is not None else "CH"
        elif e.effect == "toggle_provider":
            for p in dict.fromkeys(e.provider_ids or []):
                if p is None:
                    continue
                if (user, p) in members:
                    del members[(user, p)]
                else:
                    members[(user, p)] = e.country
    return sorted((u, p, c) for (u, p), c in members.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subscriptions_equal_sequential_replay(spark, folder):
    actions = catalog(spark, data_dir(folder)).user_actions
    eff = ST.effects(actions.unionAll(actions.where("event_id % 3 = 0")))  # a third is delivered again
    events = ST.effects(ST.deduplicate_events(actions)).where(F.col("effect").isin("replace_subscriptions", "toggle_provider", "reset_settings")).select(
        "user_id", "event_id", "ts", "effect", "provider_ids", "country").collect()
    got = sorted(tuple(r) for r in ST.current_subscriptions(eff).select("user_id", "provider_id", "country")
                 .collect())
    assert got == replay(events)
