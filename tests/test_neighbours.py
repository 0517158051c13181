"""Nearest neighbours and the mood signal of a request, against hand-computed values."""

from __future__ import annotations

import numpy as np
import pytest

from cinetaste.operators.classify import nearest


def test_nearest_rows_equal_direct_distances():
    rng = np.random.default_rng(5)
    x, q = rng.normal(size=(60, 8)), rng.normal(size=(50, 8))
    x[7] = x[3]  # equal distances keep row order
    direct = ((q[:, None] - x[None]) ** 2).sum(axis=2).round(9)
    assert (nearest(q, x, 5, block=7) == np.argsort(direct, axis=1, kind="stable")[:, :5]).all()
