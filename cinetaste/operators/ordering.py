"""Skew-safe numbering of rows in a total order, globally or within groups.

``row_number`` over ``Window.partitionBy(user)`` sorts each group inside a single
task; with one account holding a large share of all events that task becomes the
job.  Here rows are range-partitioned on the full sort key instead (the sampler
splits a hot group across many tasks), numbered per partition, and shifted by the
running total of the partition sizes.  Positions within a group are then the
global position minus the group's first position, found with a partially
aggregated ``min``.

Top-k per group does not need this: ``row_number() <= k`` is planned as a
``WindowGroupLimit`` that keeps only k rows per group in every map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import durable

_POS = "_cinetaste_pos"


def _as_sort(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_positions(df: DataFrame, order: list, out: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0-based position of each row in ``order`` (must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [_as_sort(c) for c in order]
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # The sampled range bounds must not change between the two uses below.
    ranged = durable(ranged)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, so a global window over it is cheap.
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        out,
        F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33),
    )
    return numbered.drop("_pid", "_mid", "_off")


def positions_within(df: DataFrame, group: list[str], order: list, out: str = "position",
                     start: int = 1) -> DataFrame:
    """Add ``out``: position of each row within its group, from ``start``, in ``order``."""
    keyed = global_positions(df, [*group, *order], out=_POS)
    first = keyed.groupBy(*group).agg(F.min(_POS).alias("_first"))
    return (
        keyed.join(first, group)
        .withColumn(out, (F.col(_POS) - F.col("_first") + F.lit(start)).cast("int"))
        .drop(_POS, "_first")
    )


def exact_percentiles(df: DataFrame, group: list[str], value: str,
                      probs: dict[str, float]) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per group.

    Rows are counted per distinct value first, so equal values never meet in one task.  The
    distinct values are range-partitioned, and running totals of their counts tell which value
    holds each requested rank.  Nulls are left out.  Returns ``group``, ``n`` and one column per
    entry of ``probs``.
    """
    keys = group or ["_g"]
    work = df.select(*group, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    if not group:
        work = work.withColumn("_g", F.lit(0))
    order = [*keys, "_v"]
    counted = durable(
        work.groupBy(*order).agg(F.count(F.lit(1)).alias("_c"))
        .repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order)
        .withColumn("_pid", F.spark_partition_id()))
    # One row per partition: a tiny table, so a global window over it is cheap.
    offsets = counted.groupBy("_pid").agg(F.sum("_c").alias("_n")).select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    spans = counted.withColumn("_end", F.sum("_c").over(Window.partitionBy("_pid").orderBy(*order))) \
        .join(F.broadcast(offsets), "_pid") \
        .select(*order, "_c", (F.col("_off") + F.col("_end")).alias("_end"))
    totals = spans.groupBy(*keys).agg(F.sum("_c").alias("n"), F.min(F.col("_end") - F.col("_c")).alias("_first"))
    ranked = spans.join(totals if group else F.broadcast(totals), keys)
    end = F.col("_end") - F.col("_first")

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= end - F.col("_c")) & (rank < end), F.col("_v")))

    ranks = {name: F.lit(float(p)) * (F.col("n") - 1) for name, p in probs.items()}
    found = ranked.groupBy(*keys, "n").agg(
        *[value_at(F.floor(h)).alias(f"_lo_{name}") for name, h in ranks.items()],
        *[value_at(F.ceil(h)).alias(f"_hi_{name}") for name, h in ranks.items()])
    return found.select(*group, "n", *[
        (F.col(f"_lo_{name}") + (h - F.floor(h)) * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name)
        for name, h in ranks.items()])


def last_before(df: DataFrame, pos: str, value: Column, out: str, block: int = 1_000_000) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` at or before each row, along all rows.

    ``pos`` numbers the rows without gaps, as ``global_positions`` does. Rows are walked in blocks
    of fixed size, and only the last value of each block passes to later ones.
    """
    marked = df.withColumn("_block", F.floor(F.col(pos) / block)).withColumn(out, value)
    ends = marked.where(F.col(out).isNotNull()).groupBy("_block").agg(F.max_by(out, pos).alias("_end"))
    # One row per block of a million rows: small enough for a global window.
    before = marked.select("_block").distinct().join(ends, "_block", "left").select(
        "_block", F.last("_end", ignorenulls=True).over(
            Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    within = F.last(out, ignorenulls=True).over(Window.partitionBy("_block").orderBy(pos))
    return marked.withColumn(out, within).join(before, "_block").withColumn(
        out, F.coalesce(out, "_carried")).drop("_block", "_carried")
