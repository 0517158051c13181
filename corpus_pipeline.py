"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept, from a table on shared storage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetaste.llm.packing import packed
from cinetaste.llm.pii import masked, personal_data
from cinetaste.llm.quality_rules import quality_rules
from cinetaste.llm.simhash import first_of_groups
from cinetaste.llm.substrings import without_copied_passages
from cinetaste.llm.tables import written


def _with_text(found: DataFrame, text: Column) -> DataFrame:
    """The input columns in ``row`` with another text, and ``n_chars`` to match it."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*(new.get(n, F.col("row").getField(n)).alias(n) for n in found.schema["row"].dataType.names))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    # A filter would be pushed below the rules and evaluate them again; unpacking a list is not.
    found = quality_rules(docs).select(F.explode(F.when(F.col("kept"), F.array(F.struct("row", "clean_text")))).alias("kept"))
    return _with_text(found.select("kept.*"), F.col("clean_text"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return first_of_groups(docs)


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; a document with nothing else goes."""
    found = without_copied_passages(docs)
    return _with_text(found.where("n_removed = 0 or n_removed < n_words"), F.col("clean_text"))


def privacy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which personal data is replaced by its kind."""
    return _with_text(personal_data(docs), masked(F.col("row.text"), F.col("found")))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, packed into token sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(docs, tokenizer).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("near-duplicates", near_copies),
    ("copied passages", passages),
    ("personal data", privacy),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
