"""Labelled rows are packed into few tasks before a model is fitted."""

from __future__ import annotations

from cinetaste.operators import classify as CL
from cinetaste.plans.classifier import labelled_splits
from compare import data_dir


def test_fits_run_in_as_many_tasks_as_the_rows_need(spark):
    splits, _ = labelled_splits(spark, data_dir("sf0.01"))
    assert splits.rdd.getNumPartitions() == 1


def test_packed_rows_are_whole_and_in_order(spark):
    packed = CL.for_fitting(spark.range(0, 4500, 1, 50))
    assert packed.rdd.getNumPartitions() == 3
    assert [r.id for r in packed.collect()] == list(range(4500))
