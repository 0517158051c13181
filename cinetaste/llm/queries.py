"""Each corpus operator applied to the tables of a folder, with digest columns for comparison."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import bpe_decoded, bpe_encoded, digest_of_ids
from .chats import conversations, learned_text, turn_links, turns
from .clusters import clustered
from .huffman import encoded, read_ids, write_ids
from .lexical_search import ranked
from .packing import packed
from .pii import CHECKS, as_list, count_of, personal_data
from .quality_rules import BLANK_RUN, BLANKS, quality_rules
from .simhash import near_duplicates
from .substrings import without_copied_passages
from .syncmers import edit_resistance
from .tables import shared_folder, written
from .toxicity import held_out, toxicity
from .warc import read_warc, write_warc


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A public tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, line and repetition measures of every document and whether it is kept."""
    judged = quality_rules(_table(spark, sf_dir, "documents"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, sf_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 2048 tokens, with a checksum per piece."""
    pieces = packed(_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "window", "step_id")


def huffman_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All texts encoded, written to Huffman-coded files and read back, with a checksum each."""
    target = shared_folder(spark, "token-files")
    write_ids(encoded(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json")), target)
    found = read_ids(spark, target)
    return found.select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to WARC archives; what the archives say of each page."""
    target = shared_folder(spark, "warc")
    write_warc(_table(spark, sf_dir, "pages"), target)
    found = read_warc(spark, target, with_payload=False)
    return found.select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def syncmer_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return edit_resistance(_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans and a digest of the strict kinds."""
    found = personal_data(_table(spark, sf_dir, "documents"))
    counts = [count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in CHECKS]
    return found.select(
        "row.doc_id", *counts, F.sha2(as_list(F.col("found"), CHECKS), 256).alias("base_sha256"),
        as_list(F.col("found")).alias("spans"))


def copied_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one has the passage, and what is left."""
    found = without_copied_passages(_table(spark, sf_dir, "documents"))
    words = F.regexp_replace(F.btrim(F.coalesce("clean_text", F.lit("")), F.lit(BLANKS)), BLANK_RUN, " ")
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept back from the fit."""
    found = toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return found.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("spans").alias("n_spans"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text encoded and decoded again, with digests of the ids and of the decoded text."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    # Stored in between, so that no task holds what encoding and decoding need at the same time.
    coded = written(bpe_encoded(_table(spark, sf_dir, "documents"), tokenizer), "ids")
    return coded.select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        digest_of_ids(F.col("ids")).alias("ids_sha256"),
        F.sha2(bpe_decoded(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Conversations given as rows of ``conv_id, turn, role, text``, formatted and read back, with digests.

    Rows without a turn come first; those that share a turn follow one another by role and text.
    """
    texts = rows.select(F.col("conv_id").alias("tree"), F.coalesce(F.col("turn").cast("long"), F.lit(-1 << 63)).alias("id"), "role", "text")
    chats = conversations(turn_links(texts), texts)
    read = chats.select(F.col("tree").alias("conv_id"), "chat", F.explode(F.array(turns(F.col("chat")))).alias("turns"),
                        F.explode(F.array(learned_text(F.col("chat"), F.col("loss")))).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every embedding, its squared distance, the sums of distances and a digest of the centroid."""
    found, centroids = clustered(_table(spark, sf_dir, "embeddings"))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def own(values: list, kind: str) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster")).cast(kind)

    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance",
        own([inertia.get(c, 0) for c in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), own(digests, "string").alias("centroid_sha256"))


def benchmark_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item by weighted terms."""
    found = ranked(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(F.col("search").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
