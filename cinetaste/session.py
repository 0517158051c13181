"""Session construction and lineage cutting."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "cinetaste",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew-join splitting, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Vector sums are typed aggregates; keep up to 4096 groups per task in the hash map
        # before falling back to sorting (the default of 128 sorts almost every vector sum).
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "4096")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage and must be configured; only a
    local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinetaste-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def durable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the reliable checkpoint folder and cut its lineage.

    Used where a plan is consumed more than once and must not be recomputed
    differently (sampled range boundaries, iterative algorithms), and where a lost
    executor must not force a replay of a long lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release(*tables: DataFrame) -> None:
    """Remove the files that ``durable`` wrote for ``tables``, which can't be read afterwards.

    Long iterations would otherwise keep every step on disk. Spark removes the shuffle files of
    past steps when its driver collects garbage, so that is asked for as well.
    """
    for df in tables:
        written = df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
        if written.isDefined():
            path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(written.get())
            path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    if tables:
        tables[0].sparkSession.sparkContext._jvm.System.gc()
