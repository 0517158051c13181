"""Tables that outlive a run.

A stored table is a list of Parquet folders, named by a small manifest. Every change writes new
folders first and then the next manifest, under a temporary name that is renamed at the end. A
later run reads the manifest with the highest number, which only ever names complete folders, so
a run that dies in between leaves the last complete version in place. Nothing is deleted: older
versions stay readable until whoever owns the storage removes them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_checkpoint_dir

OUTPUT_CONF = "spark.cinetaste.output.dir"

#: After this many tables of changes a stored table is written again as a whole, so that reading it stays cheap.
MOST_PARTS = 10


@dataclass
class Version:
    number: int
    folders: list[str]                 # oldest first
    facts: dict = field(default_factory=dict)


class Versions:
    """The stored tables that belong to one catalog folder."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str | None = None):
        """``root`` wins, then ``spark.cinetaste.output.dir``, then ``spark.checkpoint.dir``.

        A local session without any of them keeps its tables in its own checkpoint folder.
        """
        base = root or spark.conf.get(OUTPUT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None) \
            or ensure_checkpoint_dir(spark)
        catalog = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
        self.spark, self.root = spark, f"{base.rstrip('/')}/cinetaste-tables/{catalog}"

    def _hadoop(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def current(self, name: str) -> Version | None:
        """The last complete version of a table, or None before the first."""
        fs, folder = self._hadoop(f"{self.root}/{name}/versions")
        if not fs.exists(folder):
            return None
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        last = max((n for n in names if n.endswith(".json") and not n.startswith(".")), default=None)
        if last is None:
            return None
        text = self.spark.read.text(f"{self.root}/{name}/versions/{last}", wholetext=True).first()[0]
        found = json.loads(text)
        return Version(int(last.removesuffix(".json")), found["folders"], found["facts"])

    def new_folder(self, name: str) -> str:
        """A folder for new rows; it belongs to no version until ``publish`` names it."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def write(self, name: str, rows: DataFrame) -> str:
        path = self.new_folder(name)
        rows.write.mode("errorifexists").parquet(path)
        return path

    def publish(self, name: str, folders: list[str], facts: dict | None = None, after: Version | None = None) -> Version:
        """Make ``folders`` the next version after ``after``; another writer's version in between is an error."""
        number = after.number + 1 if after else 1
        fs, target = self._hadoop(f"{self.root}/{name}/versions/{number:09d}.json")
        _, hidden = self._hadoop(f"{self.root}/{name}/versions/.{uuid.uuid4().hex}")
        out = fs.create(hidden)
        out.write(json.dumps({"folders": folders, "facts": facts or {}}).encode())
        out.close()
        if fs.exists(target) or not fs.rename(hidden, target):
            raise RuntimeError(f"{target} was written by another run in the meantime")
        return Version(number, folders, facts or {})

    def read(self, version: Version) -> list[DataFrame]:
        """The rows of each folder of a version, oldest first."""
        return [self.spark.read.parquet(f) for f in version.folders]
