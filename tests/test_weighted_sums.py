"""Sums of weighted vectors per user against plain sums, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from cinetaste.operators import profiles


@pytest.mark.parametrize("users_at_once", [3, 20_000])
def test_weighted_sums_equal_plain_sums(spark, users_at_once):
    rng = np.random.default_rng(1)
    rows = [(int(u), float(w), a.tolist(), None if w > .9 else [float(u)]) for u, w, a in
            zip(rng.integers(0, 20, 200), rng.uniform(-1, 1, 200), rng.normal(size=(200, 3)))] + [(None, 1.0, [1.0] * 3, [1.0])]
    found = profiles.weighted_sums(spark.createDataFrame(rows, "user_id long, weight double, a array<double>, b array<double>"),
                                   {"a": 3, "b": 1}, users_at_once, 7).collect()
    assert sorted(r.user_id for r in found) == sorted({u for u, *_ in rows if u is not None})
    for r in found:
        own = [x for x in rows if x[0] == r.user_id]
        assert r.a == pytest.approx(sum(w * np.array(a) for _, w, a, _ in own))
        assert r.b == pytest.approx([sum(w * b[0] for _, w, _, b in own if b)])
