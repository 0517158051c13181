"""Readers for the hand-made inputs that arrive as files: labelled keywords and mood maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_LABEL_COLUMNS = ["keyword_id", "keyword_name", "assigned_moods", "assignment_type"]
MOOD_MAP_TYPE = T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))


def read_labeled_keywords(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated keyword label file, typed like the ``keyword_labels`` table.

    Fails when a required column is missing; optional columns are added as nulls.
    """
    raw = spark.read.option("sep", "\t").option("header", True).csv(path)
    missing = [c for c in REQUIRED_LABEL_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"labelled keyword file lacks columns {missing}")
    optional = {"movie_count": "bigint", "confidence": "string", "short_reason": "string"}
    return raw.select(
        F.col("keyword_id").cast("bigint").alias("keyword_id"),
        F.col("keyword_name"),
        *[(F.col(c).cast(t) if c in raw.columns else F.lit(None).cast(t)).alias(c)
          for c, t in [("movie_count", optional["movie_count"])]],
        F.col("assigned_moods"),
        F.col("assignment_type"),
        *[(F.col(c).cast(t) if c in raw.columns else F.lit(None).cast(t)).alias(c)
          for c, t in [("confidence", optional["confidence"]), ("short_reason", optional["short_reason"])]],
    )


def read_mood_map(spark: SparkSession, path: str) -> DataFrame:
    """A JSON object ``name -> {mood -> weight}`` as rows ``(name, moods)``.

    Names with an empty rule keep an empty map, so they still count where a mean over
    mapped names is taken.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(F.explode(F.from_json("value", MOOD_MAP_TYPE)).alias("name", "moods"))
