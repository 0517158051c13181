"""Stored profiles: a later run finds them and computes changed users only."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinetaste.operators import state as ST
from cinetaste.plans import profiles as P
from cinetaste.plans.common import catalog
from cinetaste.session import durable
from cinetaste.sources.versions import Versions
from compare import data_dir


def _rows(tables, version):
    return {r.user_id: r for r in tables.read(version)[0].collect()}


def test_later_runs_keep_the_profiles_of_unchanged_users(spark, tmp_path):
    base, root = data_dir("sf0.001"), str(tmp_path)
    tables = Versions(spark, base, root)
    effects = durable(ST.effects(catalog(spark, base).user_actions))
    users = sorted(r.user_id for r in ST.current_ratings(effects).select("user_id").distinct().collect())
    late, gone, same = users[0], users[1], users[2:]

    first = P.refresh_profiles(spark, base, P.user_state(effects.where(F.col("user_id") != late)), root=root)
    assert sorted(_rows(tables, first)) == users[1:]

    # One user joins and another loses everything. Watchlists don't count, so the others keep their old
    # profiles even where one made from this state would differ.
    state = P.user_state(effects.where((F.col("user_id") != gone) & ~F.col("effect").isin("watch_add", "watch_remove")))
    second = P.refresh_profiles(spark, base, state, root=root)
    old, new = _rows(tables, first), _rows(tables, second)
    assert second.number == 2 and sorted(new) == [late, *same]
    assert [new[u].asDict() for u in same] == [old[u].asDict() for u in same]

    assert P.refresh_profiles(spark, base, state, root=root) == second
    assert tables.current("profiles").number == 2
