"""Token ids in compact files: canonical Huffman codes of limited length from global counts.

A file holds the ids of documents in ascending order as one stream of bits, the bit offset of
every block of ids, the documents' ids and lengths, and the code lengths, from which canonical
codes follow. Blocks are independent: a reader decodes all of them side by side, one table
lookup per id.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import folder, new_file
from .tables import written
from .tokens import IDS, joined_ids, load, remembered, words

MAGIC = b"IDHUF1\0\0"
SHORT = np.dtype("<u2")


def encoded(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
            end_id: int = 0) -> DataFrame:
    """``id, ids`` of every row: the ids of its whole text and ``end_id``, as 16-bit numbers.

    Null and empty texts have ``end_id`` alone.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    if load(tokenizer).get_vocab_size() > 1 << 16:
        raise ValueError("ids of this tokenizer need more than 16 bits")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids_of, known), end = remembered(tokenizer), np.array([end_id], SHORT).tobytes()
        for batch in batches:
            ids = [x.astype(SHORT).tobytes() + end for x in joined_ids(batch["words"], ids_of, known)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(ids, pa.binary())], ["id", "ids"])

    return rows.mapInArrow(encode, f"id {kind}, ids binary")


def write_ids(coded: DataFrame, target: str, max_bits: int = 20, block: int = 1024,
              file_ids: int = 1 << 22) -> DataFrame:
    """Write ``id, ids`` rows to files under the folder ``target`` in ascending order of ``id``.

    Returns the manifest, one row per file: ``file, n_docs, n_ids, n_bytes, checksum``. It is also
    kept as the table ``manifest`` beside the files. Null ids come first, ties follow their ids.
    An empty table writes no file. Ids that never occur have no code.
    """
    coded = written(coded, "token-ids")
    lengths = code_lengths(id_counts(coded), max_bits)
    codes = canonical_codes(lengths)
    book = zlib.compress(lengths.tobytes())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0
        for batch in batches:
            for key, own in zip(batch["id"], batch["ids"]):
                keys.append(key.as_py())
                ids.append(np.frombuffer(own.as_buffer(), SHORT))
                size += len(ids[-1])
                if size >= file_ids:
                    yield save(f"part-{part:07d}-{number:05d}.ids", pa.array(keys, batch["id"].type), ids)
                    keys, ids, size, number = [], [], 0, number + 1
            kind = batch["id"].type
        if keys:
            yield save(f"part-{part:07d}-{number:05d}.ids", pa.array(keys, kind), ids)

    def save(name: str, keys: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
        bits, offsets = to_bits(np.concatenate(ids), lengths, codes, block)
        docs = pa.RecordBatch.from_arrays([keys, pa.array([len(x) for x in ids])], ["id", "n"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema) as stream:
            stream.write_batch(docs)
        parts = [book, sink.getvalue().to_pybytes(), offsets.tobytes(), bits]
        head = json.dumps({"block": block, "n_ids": sum(map(len, ids)), "parts": [len(x) for x in parts]}).encode()
        data = b"".join([MAGIC, struct.pack("<I", len(head)), head, *parts])
        with new_file(target, name) as out:
            out.write(data)
        row = [name, len(ids), sum(map(len, ids)), len(data), zlib.crc32(data)]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["file", "n_docs", "n_ids", "n_bytes", "checksum"])

    manifest = coded.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions("id", "ids").mapInArrow(
        write, "file string, n_docs long, n_ids long, n_bytes long, checksum long")
    manifest.write.parquet(f"{target}/manifest")
    return coded.sparkSession.read.schema(manifest.schema).parquet(f"{target}/manifest")


def read_ids(spark: SparkSession, source: str, id_type: str = "long") -> DataFrame:
    """``id, start, ids`` of every document in the files that the manifest under ``source`` names.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit
    numbers. A file that differs from its checksum
    raises an error.
    """
    files = spark.read.parquet(f"{source}/manifest")
    before = F.sum("n_ids").over(Window.orderBy("file")) - F.col("n_ids")
    files = files.select("file", "checksum", before.alias("before"))
    # One task per file or so: the manifest is far smaller than what it stands for.
    files = files.repartition(max(1, files.count()), "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = folder(source)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_stream(f"{path}/{row['file']}", compression=None) as file:
                    data = file.read()
                if zlib.crc32(data) != row["checksum"]:
                    raise ValueError(f"{row['file']} is damaged")
                docs, ids = parse(data)
                ends = np.cumsum(docs["n"].to_numpy())
                starts = ends - docs["n"].to_numpy()
                yield pa.RecordBatch.from_arrays([
                    docs["id"], pa.array(starts + row["before"]),
                    pa.array([ids[a:b].astype(IDS).tobytes() for a, b in zip(starts, ends)], pa.binary())], ["id", "start", "ids"])

    return files.mapInArrow(read, f"id {id_type}, start long, ids binary")


def parse(data: bytes) -> tuple[pa.RecordBatch, np.ndarray]:
    """The documents and the ids of a file."""
    if not data.startswith(MAGIC):
        raise ValueError("not a file of token ids")
    at = len(MAGIC) + 4
    size = struct.unpack("<I", data[at - 4:at])[0]
    head = json.loads(data[at:at + size])
    parts, at = [], at + size
    for size in head["parts"]:
        parts.append(memoryview(data)[at:at + size])
        at += size
    lengths = np.frombuffer(zlib.decompress(parts[0]), np.uint8)
    docs = pa.ipc.open_stream(parts[1]).read_next_batch()
    return docs, from_bits(parts[3], np.frombuffer(parts[2], "<u8"), lengths, head["block"], head["n_ids"])


def id_counts(coded: DataFrame) -> np.ndarray:
    """How often each id occurs in all rows; as long as the vocabulary, which bounds it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                total += np.bincount(np.frombuffer(ids.as_buffer(), SHORT), minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    found = coded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = np.zeros(1 << 16, np.int64)
    for row in found.collect():
        counts[row["token"]] = row["n"]
    return counts


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Lengths of the best prefix code of at most ``max_bits`` bits, by the package-merge method."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError("too many ids for this code length")
    leaves = row = counts[used]
    is_leaf = [np.ones(len(used), bool)]
    for _ in range(max_bits - 1):
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        row = both[order]
        is_leaf.append(order < len(leaves))
    take = 2 * len(used) - 2
    for level in reversed(is_leaf):
        n = int(level[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint64)
    code = last = 0
    for i in np.lexsort((np.arange(len(lengths)), lengths)):
        if size := int(lengths[i]):
            code <<= size - last
            codes[i], code, last = code, code + 1, size
    return codes


def to_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray, block: int) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` end to end, and the bit offset of every ``block`` ids."""
    size = lengths[ids].astype(np.int64)
    starts = np.cumsum(size) - size
    word = starts >> 5
    value = codes[ids] << (64 - (starts & 31) - size).astype(np.uint64)
    n = int(word[-1]) + 2 if len(ids) else 0
    # Codes share no bit, so sums of up to 32 bits are exact in doubles.
    total = np.bincount(word, (value >> np.uint64(32)).astype(float), n)
    total += np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(float), n)
    return total.astype(">u4").tobytes(), starts[::block].astype("<u8")


def from_bits(bits: bytes, offsets: np.ndarray, lengths: np.ndarray, block: int, n: int) -> np.ndarray:
    """The ``n`` ids of a stream: every block advances by one id per table lookup."""
    if not n:
        return np.zeros(0, SHORT)
    width = int(lengths.max())
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    table = np.repeat((order << 8) | lengths[order], 1 << (width - lengths[order].astype(np.int64)))
    table = np.concatenate([table, np.ones((1 << width) - len(table), table.dtype)]).astype(np.int64)
    raw = np.concatenate([np.frombuffer(bits, np.uint8), np.zeros(8 + width * block // 8, np.uint8)]).astype(np.uint32)
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    at, mask = offsets.astype(np.int64), (1 << width) - 1
    out = np.empty((block, len(at)), SHORT)
    for row in out:
        found = table[(window[at >> 3] >> (32 - width - (at & 7))) & mask]
        row[:] = found >> 8
        at += found & 255
    return out.T.reshape(-1)[:n]
