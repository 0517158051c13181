"""Stratified split: part sizes, per-mood shares within one, and the same result on every run."""

from __future__ import annotations

import math

import pytest

from cinetaste.plans.classifier import stratified_split
from compare import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_split_sizes_and_shares(spark, folder):
    rows = stratified_split(spark, data_dir(folder)).collect()
    n = len(rows)
    n_test = math.ceil(0.1 * n)
    n_val = math.ceil(0.125 * (n - n_test))
    parts = {"train": [], "validation": [], "test": []}
    for r in rows:
        parts[r.split].append(r)
    assert len(parts["test"]) == n_test
    assert len(parts["validation"]) == n_val
    assert len(parts["train"]) == n - n_test - n_val
    moods = {r.mood for r in rows}
    total = {m: sum(1 for r in rows if r.mood == m) for m in moods}
    for m in moods:
        share = sum(1 for r in parts["test"] if r.mood == m)
        assert abs(share - n_test * total[m] / n) < 1 + 1e-9
        rest = total[m] - share
        val = sum(1 for r in parts["validation"] if r.mood == m)
        assert abs(val - n_val * rest / (n - n_test)) < 1 + 1e-9
    again = {r.keyword_id: r.split for r in stratified_split(spark, data_dir(folder)).collect()}
    assert again == {r.keyword_id: r.split for r in rows}


def test_split_of_1049_rows_matches_published_sizes():
    n = 1049
    n_test = math.ceil(0.1 * n)
    n_val = math.ceil(0.125 * (n - n_test))
    assert (n - n_test - n_val, n_val, n_test) == (826, 118, 105)
