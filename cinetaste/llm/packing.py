"""Hierarchical packing of documents into token sequences of several context sizes.

Each piece belongs to the smallest size that holds it. The longest pieces open windows of their
size, gaps are filled from shorter ones, and a piece is cut only where nothing fits. So every
window is full but the last one of a task. Full windows are then dealt to step groups of nearly
equal token counts. Tasks pack what they read: no id is shuffled, and memory holds one group.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heapreplace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import IDS, joined_ids, remembered, words

#: A piece: length, index of its document in the group, first token.
Piece = tuple[int, int, int]


def packed(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
           sizes: tuple[int, ...] = (512, 1024, 2048), end_id: int = 1,
           group_tokens: int = 1_000_000, step_tokens: int = 65_536) -> DataFrame:
    """Pack all documents; one row per piece, and every token in exactly one piece.

    Returns ``id, start, length, doc_tokens, sequence_id, offset, window, step_id, ids``: the
    piece's place in its document and in its sequence, the size of that sequence's window, the
    step group it trains in, and its ids as little-endian unsigned 32-bit numbers.

    * null and empty texts are one ``end_id``; null and repeated ids are packed like others;
    * a text longer than the largest size is cut into full windows and a rest;
    * an empty table gives an empty result.

    ``sizes`` rise; a window is full, but for the last one of each task.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode, known), end = remembered(tokenizer), np.array([end_id], IDS).tobytes()
        number = TaskContext.get().partitionId() << 32
        step = number
        held: list = []  # (id, ids, first token, tokens of the document)
        tokens = 0
        for batch in batches:
            for key, ids in zip(batch["id"], joined_ids(batch["words"], encode, known)):
                ids = ids.tobytes() + end
                held.append((key, ids, 0, len(ids) // 4))
                tokens += len(ids) // 4
                if tokens >= group_tokens:
                    full, rest = windows([(len(x[1]) // 4, i, 0) for i, x in enumerate(held)], sizes)
                    steps = balanced([sum(p[0] for p in w) for _, w in full], step_tokens)
                    yield _rows(full, held, steps, number, step, batch.schema.field("id").type)
                    number, step = number + len(full), step + max(steps, default=-1) + 1
                    held = [(held[i][0], held[i][1][4 * a:4 * (a + n)], held[i][2] + a, held[i][3])
                            for n, i, a in rest]
                    tokens = sum(n for n, _, _ in rest)
            kept_type = batch.schema.field("id").type
        if held:
            full, rest = windows([(len(x[1]) // 4, i, 0) for i, x in enumerate(held)], sizes)
            full += [(sizes[-1], rest)] if rest else []
            steps = balanced([sum(p[0] for p in w) for _, w in full], step_tokens)
            yield _rows(full, held, steps, number, step, kept_type)

    return rows.mapInArrow(pack, (
        f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "window int, step_id long, ids binary"))


def windows(pieces: list[Piece], sizes: tuple[int, ...]) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows as (size, pieces), and the pieces of the one window that stayed open."""
    full, pool, top = [], [], sizes[-1]
    for n, i, a in pieces:
        while n > top:
            full.append((top, [(top, i, a)]))
            n, a = n - top, a + top
        pool.append((n, i, a))
    pool.sort()
    while pool:
        window = [pool.pop()]
        size = next(s for s in sizes if s >= window[0][0])
        gap = size - window[0][0]
        while gap and pool:
            at = bisect_right(pool, gap, key=lambda p: p[0]) - 1
            if at >= 0:
                window.append(pool.pop(at))
            else:
                n, i, a = pool[0]
                window.append((gap, i, a))
                pool[0] = (n - gap, i, a + gap)
            gap -= window[-1][0]
        if gap:
            return full, window
        full.append((size, window))
    return full, []


def balanced(lengths: list[int], step_tokens: int) -> list[int]:
    """A step group for each window: the longest first, each to the group with the fewest tokens."""
    loads = [(0, g) for g in range(max(1, -(-sum(lengths) // step_tokens)))]
    heapify(loads)
    steps = [0] * len(lengths)
    for w in sorted(range(len(lengths)), key=lambda w: -lengths[w]):
        load, steps[w] = loads[0]
        heapreplace(loads, (load + lengths[w], steps[w]))
    return steps


def _rows(full: list, held: list, steps: list[int], number: int, step: int, kind: pa.DataType) -> pa.RecordBatch:
    rows = []
    for w, (size, window) in enumerate(full):
        offset = 0
        for n, i, a in window:
            key, ids, first, total = held[i]
            rows.append((key.as_py(), first + a, n, total, number + w, offset, size, step + steps[w],
                         ids[4 * a:4 * (a + n)]))
            offset += n
    long = pa.int64()
    kinds = [kind, long, long, long, long, long, pa.int32(), long, pa.binary()]
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "window", "step_id", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
