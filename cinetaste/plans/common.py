"""Shared plumbing for jobs: table access, output folders, cached intermediates."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_checkpoint_dir
from ..sources.catalog import Catalog
from ..sources.versions import OUTPUT_CONF


def catalog(spark: SparkSession, base_dir: str) -> Catalog:
    return Catalog(spark, base_dir)


def output_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one job's written tables.

    ``root`` wins, then the ``spark.cinetaste.output.dir`` setting, then a folder
    inside the session's checkpoint folder.  Every call gets a new sub-folder, so
    a job never overwrites or removes data it did not write itself.
    """
    base = root or _conf(spark, OUTPUT_CONF)
    if not base:
        base = os.path.join(ensure_checkpoint_dir(spark), "cinetaste-output")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def inputs_key(spark: SparkSession, base_dir: str, tables: list[str]) -> str:
    """A digest of names, sizes and times of the tables' files: it changes whenever one of the tables does."""
    jvm = spark.sparkContext._jvm
    found = []
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(base_dir, f"{table}.parquet"))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        return spark.conf.get(key, None)
    except Exception:
        return None


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return a DataFrame that reads the written copy (lineage cut)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
