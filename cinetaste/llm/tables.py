"""Intermediate tables on shared storage, and connected components over them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the session's checkpoint folder, which all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table to shared storage and read it again.

    Cuts the lineage: a lost executor costs the tasks that ran on it, never the steps before,
    and a table that several steps read is computed once.
    """
    path = shared_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Components of an undirected graph given as two long columns, ``u`` and ``v``.

    Returns ``node, component`` for every node with an edge to another; the component is its
    smallest node. Alternates large-star and small-star steps, so that the number of rounds
    follows the logarithm of a component's size. A hub's neighbours are never gathered: its
    minimum is aggregated and joined back. No edges give an empty result.
    """
    now = written(edges.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    for _ in range(max_rounds):
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        before = mark
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        near = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        now = written(near.unionByName(low.select("u", F.col("low").alias("v"))).where("u <> v").distinct(), "edges")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
