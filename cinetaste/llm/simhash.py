"""Near-duplicate groups from SimHash fingerprints and Hamming balls.

The small Hamming ball around each whole fingerprint is enumerated, and a table holds the
fingerprint under each of these values. Two fingerprints that differ in at most twice the ball's
radius meet under a common entry. Entries are walked in order, each fingerprint is linked to the
one before it, and the whole distance is verified. So a group of n copies costs a number of links
in proportion to n, never all its pairs, and no link is lost.

One table per segment of the fingerprint would need fewer entries, but all fingerprints that
share a segment meet there: a large group of near-copies would have to be compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import connected_components, written

#: Shingles whose bits are counted at once, which bounds the memory of very long texts.
BLOCK = 16384


def simhash(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """Signed 64-bit fingerprint: bit i is set if it is set in over half of the shingle hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    join = b" ".join
    grams = map(join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else (join(words),)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(g, seed) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        part = hashes[at:at + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """``simhash`` of a string column; null texts count as empty and get 0."""

    @F.pandas_udf("long")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([simhash(x, shingle, seed) for x in texts], dtype="int64")

    return of(text.cast("binary"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per input row: ``id, text_hash, fingerprint, component_id, first``.
    ``component_id`` is the smallest id reachable. ``first`` marks the row to keep of each group:
    the smallest id, then the smallest text hash. Exact repeats of that row carry the mark too.

    * null and blank texts have fingerprint 0 and are linked like any other;
    * null ids come last in a group; a group of null ids only has a null ``component_id``;
    * an empty table gives an empty result.

    ``max_distance`` is 0 or an even number; entries per fingerprint grow steeply with it.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be 0 or even")
    key = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"),
                   F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"))
    rows = written(docs.select(key.alias("key"), fingerprint(F.col(text_col), shingle).alias("fp")), "fingerprints")
    prints = written(rows.groupBy("fp").agg(F.min("key").alias("first")), "distinct-fingerprints")
    groups = connected_components(close_pairs(prints, max_distance))
    marked = prints.join(groups, prints["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root"))
    best = marked.groupBy("root").agg(F.min("first").alias("best"))
    found = rows.join(marked.join(best, "root").select("fp", "best"), "fp")
    return found.select(
        "key.id", "key.text_hash", F.col("fp").alias("fingerprint"),
        F.col("best.id").alias("component_id"), (F.col("key") == F.col("best")).alias("first"))


def first_of_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` marks as first, one per group, with all columns."""
    found = near_duplicates(docs, id_col, text_col, **options).where("first")
    # Two hashes that are never null find the row again, and a repeat of it shares both.
    first = found.select(F.xxhash64("id", "text_hash").alias("a"), F.col("text_hash").alias("b"))
    b = F.xxhash64(F.coalesce(text_col, F.lit("")))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(id_col), b).alias("a"), b.alias("b"))
    return rows.join(first, ["a", "b"], "left_semi").dropDuplicates(["a", "b"]).select("row.*")


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``u, v`` that connect all distinct fingerprints ``fp`` within ``max_distance`` bits."""
    balls = F.array(*[F.lit(_signed(m)).cast("long") for m in _flips(max_distance // 2)])
    entries = prints.select("fp", F.explode(F.transform(balls, lambda m: F.col("fp").bitwiseXOR(m))).alias("entry"))
    before = F.lag("fp").over(Window.partitionBy("entry").orderBy("fp"))
    pairs = entries.select("fp", before.alias("before")).where("before is not null")
    return pairs.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("before"))) <= max_distance).select(
        F.col("fp").alias("u"), F.col("before").alias("v"))


def _flips(radius: int) -> list[int]:
    """Masks of every way to flip at most ``radius`` of 64 bits."""
    bits = [1 << b for b in range(64)]
    return [0, *(sum(c) for n in range(1, radius + 1) for c in combinations(bits, n))]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask
