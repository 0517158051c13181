"""BPE encoding through a table of frequent words, and decoding through a table of pieces.

Spark splits all texts into words, counts them, and encodes each frequent one once, into a table on
shared storage. Tasks look words up in it and put their ids together by position, so no text is
shuffled. The table has a fixed size, however many texts there are; words that it lacks are encoded
where they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import folder
from .tables import shared_folder, written
from .tokens import IDS, Known, encoder, joined_ids, load, words


def bpe_encoded(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                most_words: int = 1_000_000) -> DataFrame:
    """``id, ids`` of every row; ids are little-endian unsigned 32-bit numbers, end to end.

    * null and empty texts have no ids; null and repeated ids are treated like others;
    * an empty table gives an empty result.

    The table holds up to ``most_words`` words, those with the most occurrences; a task needs about
    50 bytes of memory for each.
    """
    rows = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    counted = written(rows.select(F.explode("words").alias("word")).groupBy("word").count().where("count > 1"), "word-counts")
    least, total = 2, 0
    for r in counted.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).toLocalIterator():
        total += r["n"]
        if total > most_words:
            least = r["count"] + 1
            break
    table = _word_table(counted.where(F.col("count") >= least), tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, recent = _lookup(table, tokenizer), Known(300_000)
        for batch in batches:
            # Results leave in small parts, so that a task never holds those of a whole batch.
            for part in (batch.slice(a, 1000) for a in range(0, len(batch), 1000)):
                ids = pa.array([x.tobytes() for x in joined_ids(part["words"], ids_of, recent)], pa.binary())
                yield pa.RecordBatch.from_arrays([part["id"], ids], ["id", "ids"])

    return rows.mapInArrow(encode, f"id {docs.schema[id_col].dataType.simpleString()}, ids binary")


def _word_table(frequent: DataFrame, tokenizer: str) -> str:
    """The folder of a table with ``word, hash, ids`` of every given word."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer)
        for batch in batches:
            ids = pa.array(ids_of(batch["word"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(_hashes(batch["word"].to_pylist())), ids], ["word", "hash", "ids"])

    path = shared_folder(frequent.sparkSession, "words")
    frequent.select("word").mapInArrow(encode, "word string, hash long, ids binary").write.option("compression", "zstd").parquet(path)
    return path


def _hashes(words: list[str]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w.encode()) for w in words), np.uint64, len(words)).view(np.int64)


@lru_cache(maxsize=1)
def _lookup(table: str, tokenizer: str) -> Callable[[list[str]], list[bytes]]:
    """Looks words up in the table, read once per worker, and encodes those that it lacks."""
    fs, path = folder(table)
    found = pq.read_table(path, filesystem=fs).combine_chunks().sort_by("hash").combine_chunks()
    hashes, known, coded = found["hash"].to_numpy(), found["word"], found["ids"]
    pa.default_memory_pool().release_unused()
    encode = encoder(tokenizer)

    def of(new: list[str]) -> list[bytes]:
        if not len(hashes) or not new:
            return encode(new)
        at = pa.array(np.minimum(np.searchsorted(hashes, _hashes(new)), len(hashes) - 1))
        # Words are compared too: another word with the same hash is encoded like an unknown one.
        there = pc.equal(known.take(at), pa.array(new, pa.string())).to_numpy()
        ids = coded.take(at).to_pylist()
        lacking = np.flatnonzero(~there).tolist()
        for i, found_ids in zip(lacking, encode([new[i] for i in lacking])):
            ids[i] = found_ids
        return ids

    return of


@lru_cache(maxsize=1)
def pieces(tokenizer: str) -> list[bytes]:
    """The bytes that each id stands for; as long as the vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # Byte-level BPE writes visible bytes as themselves and the others as characters from 256 on.
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    names = load(tokenizer).get_vocab(with_added_tokens=True)
    out = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        out[i] = bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
    return out


def bpe_decoded(ids: Column, tokenizer: str) -> Column:
    """The text that ids of a byte-level tokenizer stand for; bytes that are no UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        piece = pieces(tokenizer).__getitem__
        return pa.array([b"".join(map(piece, np.frombuffer(x.as_buffer(), IDS).tolist())).decode(errors="replace")
                         if x.is_valid else None for x in column], pa.string())

    return decode(ids)


def digest_of_ids(ids: Column) -> Column:
    """SHA-256 in hex of the ids as decimal numbers, joined by commas."""

    @F.arrow_udf("string")
    def digest(column: pa.Array) -> pa.Array:
        out = []
        for x in column:
            ids = np.frombuffer(x.as_buffer() or b"", IDS)
            name = decimals(1 << int(ids.max(initial=0)).bit_length()).__getitem__
            out.append(hashlib.sha256(",".join(map(name, ids.tolist())).encode()).hexdigest())
        return pa.array(out, pa.string())

    return F.when(ids.isNotNull(), digest(F.coalesce(ids, F.lit(b""))))


@lru_cache(maxsize=20)
def decimals(size: int) -> list[str]:
    return list(map(str, range(size)))
