"""Removal of long passages that an earlier document already has, by relative Lempel-Ziv parsing.

The documents with smaller ids are the reference. Each is indexed in blocks of ``window`` words. A
document is parsed from left to right: a factor runs on as long as the block at its end occurs in
the reference, so that every factor is as long as it can be and blocks across the boundary between
two factors are looked up too. Factors, ``window`` words or more, are the duplicate passages.

Most blocks occur once, so the index is narrowed first. Each block is represented by the smallest
hash among its runs of ``run`` words; neighbouring blocks mostly share it. Only blocks whose
representative occurs in two documents go into the index. A table of bits of bounded size tells
which these are; where bits collide, a block too many is indexed and nothing is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written
from .tokens import forget

WORD_AND_BLANKS = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, words being separated by ASCII blanks."""
    return np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64)


def run_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, put together from runs of 1, 2, 4, ... words."""
    count, out, size, width = len(h) - n + 1, None, 0, 1
    if count < 1:
        return np.zeros(0, np.uint64)
    while True:
        if n & width:
            part = h[size:size + count]
            out, size = (part if out is None else _join(out, part)), size + width
        if size == n:
            return out
        h, width = _join(h[:-width], h[width:]), 2 * width


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a * MIX[0]) ^ b
    out ^= out >> np.uint64(29)
    out *= MIX[1]
    return out ^ (out >> np.uint64(32))


def representatives(h: np.ndarray, window: int, run: int) -> np.ndarray:
    """For every block of ``window`` words the smallest hash among its runs of ``run`` words."""
    least, width, span = run_hashes(h, run), 1, window - run + 1
    if len(least) < span:
        return np.zeros(0, np.uint64)
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def factors(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Greedy parse: first and last word (exclusive) of each factor, from the blocks found."""
    if not len(starts):
        return []
    starts = np.unique(starts)
    cut = np.flatnonzero(np.diff(starts) > 1) + 1
    return [(int(run[0]), int(run[-1]) + window) for run in np.split(starts, cut)]


def without_copied_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            window: int = 50, run: int = 16, max_bits: int = 1 << 27) -> DataFrame:
    """Take out every word inside a block of ``window`` words that a smaller id also has.

    Returns ``row`` (the input row as a struct, so that no input column can clash), ``n_words,
    n_removed`` and ``clean_text``, in which removed words went with the blanks after them. Blocks
    are judged on the input, not on what is left.

    * a null text has no words and stays null; texts shorter than ``window`` stay as they are;
    * rows with the same id do not remove each other's words; null ids come after all others;
    * an empty table gives an empty result.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    texts = rows.select("key", "id", F.col("text").cast("binary").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in slices(batches):
            found = [np.unique(representatives(word_hashes(x.as_py() or b""), window, run)) for x in batch["text"]]
            ids = np.repeat(batch["id"].to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(ids)], ["hash", "id"])

    shared = written(texts.mapInArrow(sketch, "hash long, id long").groupBy("hash").agg(
        F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("hash"), "shared-runs")
    bits = docs.sparkSession.sparkContext.broadcast(_bit_table(shared, max_bits))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(bits.value, np.uint8)
        for batch in batches:
            for key, own, text in zip(batch["key"], batch["id"], batch["text"]):
                h = word_hashes(text.as_py() or b"")
                at = np.flatnonzero(_is_set(table, representatives(h, window, run)))
                if len(at):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(run_hashes(h, window)[at].view(np.int64)), pa.array(np.full(len(at), own.as_py())),
                        pa.array(np.full(len(at), key.as_py())), pa.array(at.astype(np.int32))], ["hash", "id", "key", "at"])

    found = texts.mapInArrow(blocks, "hash long, id long, key long, at int")
    # A table of its own, so that a passage found in very many documents can be split in the join.
    index = written(found.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first < last").select("hash", "first"), "shared-blocks")
    marks = written(found.join(index, "hash").where("id > first").groupBy("key").agg(
        F.collect_set("at").alias("starts")), "copied-blocks")
    touched = docs.sparkSession.sparkContext.broadcast(_bit_table(marks.select(F.col("key").alias("hash")), max_bits))

    @F.pandas_udf("boolean")
    def may_change(keys: pd.Series) -> pd.Series:
        return pd.Series(_is_set(np.frombuffer(touched.value, np.uint8), keys.to_numpy().view(np.uint64)))

    # Only texts that lose something are shuffled to meet their marks.
    kind = docs.schema.simpleString()
    changed = rows.where(may_change("key")).join(marks, "key", "left").select("row", "text", "starts")
    same = rows.where(~may_change("key")).select("row", "text", F.lit(None).cast("array<int>").alias("starts"))
    joined = changed.unionByName(same)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, starts in zip(batch["text"], batch["starts"]):
                text, gone = text.as_py(), 0
                n = len((text or "").encode("utf-8", "surrogatepass").split())
                if starts.is_valid:
                    text, gone = _without(text, factors(starts.values.to_numpy(), window))
                out.append((n, gone, text))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], *columns], ["row", "n_words", "n_removed", "clean_text"])

    return joined.mapInArrow(cut, f"row {kind}, n_words long, n_removed long, clean_text string")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of up to ``most`` bytes of text, or one row, so that results stay small in memory."""
    for batch in batches:
        ends, first = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)), 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(first, last - first)
            first = last


def _without(text: str, gone: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the words of some factors, and how many words that took."""
    ends = [m.end() for m in WORD_AND_BLANKS.finditer(text)]
    begin = next(WORD_AND_BLANKS.finditer(text)).start()
    kept, at, removed = [text[:begin]], 0, 0
    for a, b in gone:
        a = max(a, at)
        kept.append(text[ends[at - 1] if at else begin:ends[a - 1] if a else begin])
        removed, at = removed + max(0, b - a), max(at, b)
    kept.append(text[ends[at - 1] if at else begin:])
    return "".join(kept), removed


def _is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(8 * len(table) - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bit_table(hashes: DataFrame, max_bits: int) -> bytes:
    """Sets the bit that each hash names; 16 bits a hash, a power of two, ``max_bits`` at most."""
    size = min(max_bits, max(1 << 12, 1 << (16 * hashes.count()).bit_length()))
    place = F.col("hash").bitwiseAND(F.lit(size - 1))
    words = hashes.select(F.shiftright(place, 5).alias("word"), F.expr("shiftleft(1L, cast(hash & 31 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(size // 32, "<u4")
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.tobytes()
