"""Ranked search by weighted terms, with early stopping (no random access, NRA).

One pass counts the searched terms in every document. A second one takes the documents in
blocks. In each block, every term has a list of documents sorted by what the term adds to their
score. A search reads its lists from the top, in step, and keeps a lower and an upper bound of
each document's score. It stops when no document outside the best can still reach them, and all
scores that matter are final. The best of all blocks together are the best of all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import written

#: Bytes of a text as its terms see them: A-Z in lower case, other ASCII but digits and letters blank.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
NO_ID = np.iinfo(np.int64).min


def terms(text: bytes, part: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in lists, so that a very long text never becomes one list."""
    folded, start = text.translate(FOLD), 0
    while start < len(folded):
        end = folded.find(b" ", start + part)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def ranked(docs: DataFrame, searches: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           search_id: str = "item_id", search_text: str = "text", block: int = 2000) -> DataFrame:
    """``search, rank, id, score``: the ``k`` best documents of every search, all if fewer score above 0.

    * null texts have no terms; a search without terms, or whose terms no document has, has no rows;
    * equal scores rank by ascending document id, null ids first; repeated rows are documents of their own;
    * searches with the same id are one, with the terms of all of them;
    * documents are read once for every ``block`` searches, whose terms a task holds in memory.
    """
    wanted = searches.select(F.col(search_id).alias("search"), F.col(search_text).cast("binary").alias("text"))
    blocks = max(1, -(-wanted.count() // block))
    part = F.pmod(F.xxhash64("search"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, (
        _best(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")),
              wanted.where(part == b).collect(), k, wanted.schema["search"].dataType.simpleString())
        for b in range(blocks)))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "search", "rank", "id", "score")


def _best(docs: DataFrame, searches: list, k: int, id_type: str) -> DataFrame:
    """The best documents of every search, ``k`` or fewer per task."""
    asked: dict = {}
    for r in searches:
        asked.setdefault(r["search"], set()).update(*terms(bytes(r["text"] or b"")))
    number = {t: i for i, t in enumerate(sorted(set().union(*asked.values())))}
    counted = written(docs.mapInArrow(_counter(number), "id long, n long, terms array<int>, counts array<long>"), "terms")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    having = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having.get(i, 0) + 1)))
                       for i in range(len(number))], np.int64)
    names = list(asked)
    lists = [np.array(sorted(number[t] for t in asked[s] if number[t] in having), np.int64) for s in names]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(names)
        for batch in batches:
            ids = batch["id"].fill_null(NO_ID).to_numpy()
            index = Postings(batch, weight, n_docs, n_terms)
            for s, own in enumerate(lists):
                scores, old = best[s]
                at, new = index.top(own, k, int(scores[-1]) if len(scores) == k else 1)
                scores, old = np.concatenate([scores, new]), np.concatenate([old, ids[at]])
                order = np.lexsort((old, -scores))[:k]
                best[s] = scores[order], old[order]
        size = [len(scores) for scores, _ in best]
        ids = np.concatenate([ids for _, ids in best] or [np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(names)), size), pa.int32()), pa.array(ids, mask=ids == NO_ID),
             pa.array(np.concatenate([scores for scores, _ in best] or [np.zeros(0, np.int64)]))],
            ["search", "id", "score"])

    rows = counted.where(F.size("terms") > 0).mapInArrow(search, "search int, id long, score long")
    keys = docs.sparkSession.createDataFrame(list(enumerate(names)), f"number int, name {id_type}")
    return rows.join(keys, rows.search == keys.number).select(F.col("name").alias("search"), "id", "score")


def _counter(number: dict[bytes, int]):
    """Task code: terms of each document in all, and how often it has each searched term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, size, found, often = [], [0], [], []
            for text in batch["text"]:
                here, total = Counter(), 0
                for some in terms(text.as_py() or b""):
                    total += len(some)
                    here.update(filter(number.__contains__, some))
                n.append(total)
                found += map(number.__getitem__, here)
                often += here.values()
                size.append(len(found))
            ends = pa.array(size, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(often, pa.int64()))], ["id", "n", "terms", "counts"])

    return count


class Postings:
    """What each term adds to the score of a block's documents, highest first."""

    def __init__(self, batch: pa.RecordBatch, weight: np.ndarray, n_docs: int, n_terms: int):
        self.size = len(batch)
        doc = np.repeat(np.arange(self.size), np.diff(batch["terms"].offsets.to_numpy()))
        term, count = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        length = 100 - 90 + (90 * batch["n"].to_numpy() * n_docs) // n_terms
        adds = weight[term] * ((1_000_000_000 * count) // (1000 * count + 8 * length[doc]))
        order = np.lexsort((-adds, term))
        self.doc, self.adds = doc[order], adds[order]
        self.ends = np.searchsorted(term[order], np.arange(len(weight) + 1))

    def top(self, terms: np.ndarray, k: int, least: int, step: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best and score ``least`` or more, with final scores.

        All documents that tie with the last of them are included.
        """
        at, end = self.ends[terms], self.ends[terms + 1]
        terms, at, end = terms[at < end], at[at < end], end[at < end]
        low = np.zeros(self.size, np.int64)
        seen = np.zeros((len(at), self.size), bool)
        while True:
            # What a list can still add to a document not met there.
            head = np.where(at < end, self.adds[np.minimum(at, len(self.adds) - 1)], 0)
            if self.size > k:
                least = max(least, int(np.partition(low, self.size - k)[self.size - k]))
            near = np.flatnonzero(low + head.sum() >= least)
            high = low[near] + head.sum() - head @ seen[:, near]
            if not ((high >= least) & (high > low[near])).any():
                found = near[high >= least]
                return found, low[found]
            for i, (a, b) in enumerate(zip(at, np.minimum(at + step, end))):
                # A document is in a list once, so plain addition is safe.
                low[self.doc[a:b]] += self.adds[a:b]
                seen[i, self.doc[a:b]] = True
            at = np.minimum(at + step, end)
            step *= 2
