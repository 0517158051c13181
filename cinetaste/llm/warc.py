"""Deterministic, sharded WARC archives.

Pages are range-sorted by id; every task writes its range as files that roll at a compressed size.
Headers and digests are made anew from the payload, so the same pages give the same bytes. A page
whose payload another page with a larger id also has becomes a revisit record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import folder, new_file
from .tables import written

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


def write_warc(pages: DataFrame, target: str, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", min_revisit_bytes: int = 1000, max_file_bytes: int = 1 << 28,
               date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row to ``*.warc.gz`` files under ``target``; return the manifest.

    The manifest, one row per file (``file, n_records, n_bytes, checksum``), is also kept as the
    table ``manifest`` beside the files, and readers go by it.

    * among rows with equal payloads of ``min_revisit_bytes`` or more the largest id is a response
      and the others revisit it; repeats of that very row stay responses;
    * a null html is an empty payload; a null url becomes ``urn:page:<id>``;
    * a row with a null id is always a response and comes first; an empty table writes no file.

    ``date`` is written into every record, so that a second run gives the same bytes.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    digests = written(rows.where(F.octet_length("payload") >= min_revisit_bytes).select(
        "id", F.sha1("payload").alias("digest")), "payload-digests")
    shared = digests.groupBy("digest").agg(F.max("id").alias("original"), F.min("id").alias("least")).where(
        "least < original")
    # Notes travel with the pages through one shuffle, each just before the page that it is about.
    notes = digests.join(shared, "digest").where("id < original").select(
        "id", F.lit(0).alias("kind"), F.col("digest").alias("url"), F.lit(None).cast("binary").alias("payload"),
        "original")
    both = notes.unionByName(rows.withColumns({"kind": F.lit(1), "original": F.lit(None).cast("long")}))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        records, revisits = _rows(batches), {}
        row = next(records, None)
        while row:
            name = f"part-{part:07d}-{number:05d}.warc.gz"
            size = count = checksum = 0
            with new_file(target, name) as out:
                while row and size < max_file_bytes:
                    key, kind, url, payload, original = row
                    if not kind:
                        revisits = {k: v for k, v in revisits.items() if k[0] == key} | {(key, url): original}
                    else:
                        digest = hashlib.sha1(payload)
                        data = gzip.compress(record(
                            key, url, payload, digest.digest(), revisits.get((key, digest.hexdigest())), date), 6, mtime=0)
                        out.write(data)
                        size, count, checksum = size + len(data), count + 1, zlib.crc32(data, checksum)
                    row = next(records, None)
            number += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (name, count, size, checksum)], ["file", "n_records", "n_bytes", "checksum"])

    manifest = both.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions("id", "kind", "url").mapInArrow(
        write, "file string, n_records long, n_bytes long, checksum long")
    manifest.write.parquet(f"{target}/manifest")
    return pages.sparkSession.read.schema(manifest.schema).parquet(f"{target}/manifest")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*((x.as_py() for x in batch[c]) for c in ("id", "kind", "url", "payload", "original")))


def record_id(key: int | None, digest: bytes) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{key}:{digest.hex()}')}>"


def record(key: int | None, url: str | None, payload: bytes, digest: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``original`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    coded = base64.b32encode(digest).decode()
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id(key, digest),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or f"urn:page:{key}").split()),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{coded}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Page-ID": key,
        "Payload-Length": len(payload),
        "WARC-Profile": PROFILE if original is not None else None,
        "WARC-Refers-To": record_id(original, digest) if original is not None else None,
        "Refers-To-Page-ID": original,
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + END


def read_warc(spark: SparkSession, source: str, with_payload: bool = True) -> DataFrame:
    """``id, url, record_type, refers_to, payload_bytes, payload_digest, payload`` of every record.

    ``payload_digest`` is the SHA-1 in hex. Revisit records have a null payload, as have all if
    ``with_payload`` is false. A block or payload that differs from its digest raises an error.
    """
    files = spark.read.parquet(f"{source}/manifest").select("file")
    # One task per file or so: the manifest is far smaller than what it stands for.
    files = files.repartition(max(1, files.count()), "file")
    kinds = {"id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = folder(source)
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, size = [], 0
                with fs.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as file:
                    for row in records(file):
                        size += len(row[-1] or b"") if with_payload else 100
                        rows.append(row if with_payload else (*row[:-1], None))
                        if size > 1 << 24:
                            yield _batch(rows, kinds)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows, kinds)

    return files.mapInArrow(read, "id long, url string, record_type string, refers_to long, payload_bytes long, "
                                  "payload_digest string, payload binary")


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))


def records(file: BinaryIO) -> Iterator[tuple]:
    """The records of an unzipped archive, each checked against its digests."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        head = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        block = file.read(int(head["Content-Length"]))
        file.read(len(END))
        payload = block.partition(END)[2] if head["WARC-Type"] == "response" else None
        digest = base64.b32decode(head["WARC-Payload-Digest"].partition(":")[2])
        own = f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
        if own != head["WARC-Block-Digest"] or payload is not None and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
        key, other = head.get("Page-ID"), head.get("Refers-To-Page-ID")
        yield (key and int(key), head["WARC-Target-URI"], head["WARC-Type"], other and int(other),
               int(head["Payload-Length"]), digest.hex(), payload)
