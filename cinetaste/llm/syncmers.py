"""Document fingerprints from closed syncmers.

A run of ``K`` characters is an anchor if the smallest of its substrings of ``S`` characters is the
first or the last one. That depends on the run alone, never on what stands around it, so an edit
changes only the anchors that it touches. A fingerprint keeps the anchors with the smallest hashes
and their places; two texts are compared by the anchors that they share in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K, S = 16, 5
#: Anchors in a fingerprint.
KEPT = 64
#: Odd constants that spread 32-bit hashes.
MIX = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def anchors(text: str | None) -> np.ndarray:
    """Rows of hash and place of the ``KEPT`` anchors with the smallest hashes, smallest first.

    An anchor that repeats counts once, at its first place. A text without anchors, such as one
    shorter than ``K``, has a single one made from the whole text.
    """
    text = text or ""
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if len(h) >= K:
        pair = _join(_spread(h), 1)
        h = _spread(_join(pair, 2)[:-1] * np.uint32(MIX[1]) + _spread(h[S - 1:]))
        span = K - S + 1
        least, width = h, 1
        while width < span:
            step = min(width, span - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        at = np.flatnonzero((h[:len(least)] == least) | (h[span - 1:] == least))
        own = h[at]
        for off in (S, 2 * S, span - 1):
            own = _spread(own * np.uint32(MIX[1]) + h[at + off])
        found, first = np.unique(own, return_index=True)
        if len(found):
            return np.stack([found[:KEPT], at[first[:KEPT]].astype(np.uint32)], axis=1)
    whole = int.from_bytes(hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()[:4])
    return np.array([[whole, 0]], np.uint32)


def _spread(h: np.ndarray) -> np.ndarray:
    h = h * np.uint32(MIX[0])
    return (h ^ (h >> np.uint32(15))) * np.uint32(MIX[2])


def _join(h: np.ndarray, step: int) -> np.ndarray:
    """Hashes of runs twice as long, from those of runs of ``step`` characters."""
    return _spread(h[:-step] * np.uint32(MIX[1]) + h[step:])


def as_text(found: np.ndarray) -> str:
    """Sixteen hex digits per anchor: its hash, then its place."""
    return found.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of anchors that two texts have in common and in the same order, 0 to 1."""
    if a.shape == b.shape and (a == b).all():
        return 1.0
    # Only hashes below both cut-offs are known to be present or absent in both texts.
    cut = min((x[-1, 0] for x in (a, b) if len(x) == KEPT), default=np.uint32(0xFFFFFFFF))
    a, b = a[a[:, 0] <= cut], b[b[:, 0] <= cut]
    _, i, j = np.intersect1d(a[:, 0], b[:, 0], assume_unique=True, return_indices=True)
    chain: list[int] = []  # longest rising run of places in b, in the order of places in a
    for place in b[j[np.argsort(a[i, 1], kind="stable")], 1].tolist():
        at = bisect_left(chain, place)
        chain[at:at + 1] = [place]
    return 2 * len(chain) / max(1, len(a) + len(b))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a string column as hex; equal texts have equal ones, null counts as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: as_text(anchors(x)))

    return of(text)


def edit_resistance(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int | None = None) -> DataFrame:
    """How fingerprints stand up to an edit, for every row.

    The edited text has its last quarter replaced by the start of the next document, by ascending
    id; the last document is followed by the first. Returns ``id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``, the last two being likenesses to
    the edited text and to the next document.

    * null texts count as empty; null ids come first; ties follow a hash of the text;
    * a single row is its own next document; an empty table gives an empty result.

    Rows are dealt to ranges of ids. The first row of each range goes to the range before it too,
    so every row meets its successor in one shuffle.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("key"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    n = buckets or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Percentiles are ids that occur, and each is the first of its range.
    found = rows.agg(F.min("key"), F.percentile_approx("key", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()
    starts = np.unique(np.array([found[0], *(found[1] or [])] if found[0] is not None else [0], np.int64))

    @F.pandas_udf("array<int>")
    def ranges(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, keys, "right") - 1
        first = starts[own] == keys.to_numpy()
        return pd.Series([[b, (b - 1) % len(starts)] if f else [b] for b, f in zip(own.tolist(), first.tolist())])

    placed = rows.select("*", F.posexplode(ranges("key")).alias("guest", "bucket"))
    placed = placed.repartition("bucket").sortWithinPartitions("bucket", "guest", "key", F.xxhash64("text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for key, text, guest, bucket in zip(*(batch[c].to_pylist() for c in ("id", "text", "guest", "bucket"))):
                if guest and (before is None or before[0] != bucket):
                    continue  # a repeat of the guest that closed this range
                own = anchors(text)
                if before and before[0] == bucket:
                    out.append(_compared(*before[1:], text, own))
                before = None if guest else (bucket, key, text, own)
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (batch["id"].type, *KINDS.values()))], ["id", *KINDS])

    return placed.select("id", "text", "guest", "bucket").mapInArrow(compare, (
        f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))


KINDS = {"n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
         "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}


def _compared(key, text: str, own: np.ndarray, after: str, after_own: np.ndarray) -> tuple:
    cut = len(text) // 4
    edited = text[:len(text) - cut] + after[:cut]
    changed = anchors(edited)
    return (key, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), as_text(own),
            as_text(changed), likeness(own, changed), likeness(own, after_own))
