"""Line-first quality rules.

Each line of a text is judged on its own: lines that are mostly punctuation, that look like
navigation, or that carry stock boilerplate are taken out. A document is rejected when too
much of it had to go, or when the whole-text measures (length, repeated phrases) fail.

Everything is a column expression on the document's own row, so there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\u000b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

#: Stock sentences of page furniture and licences, matched anywhere in a line of few words.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|licensed under|released under|cookie policy|privacy policy|"
    r"terms of (use|service)|enable javascript|lorem ipsum|subscribe to our|"
    r"click here|skip to (main )?content|powered by)\b"
)
#: A separator between menu entries.
MENU_SEPARATOR = r"(^|\s)[|>»›•·/](?=\s|$)"


def quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    min_words: int = 20,
    repeat_window: int = 8,
    max_repeat_percent: int = 30,
    max_punctuation: float = 0.2,
    boilerplate_words: int = 30,
    max_lost: float = 0.5,
) -> DataFrame:
    """Judge every row of ``docs``; one output row per input row, in place.

    Returns ``row`` (the input row as a struct, so that no input column can clash) with
    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``,
    ``clean_text`` (the lines that passed), ``lost`` (share of the non-blank characters that
    the line rules removed) and ``kept``.

    * a null or blank text has no words, fails ``min_words`` and is not kept;
    * repeated rows are judged alike, each on its own;
    * an empty table gives an empty result.

    ``repeat_window`` must be a power of two: window hashes are built by doubling.
    """
    if repeat_window < 2 or repeat_window & (repeat_window - 1):
        raise ValueError("repeat_window must be a power of two")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    out = docs.select(F.struct("*").alias("row"), text.alias("text"))
    out = out.withColumn("words", F.split(F.btrim("text", F.lit(BLANKS)), BLANK_RUN))
    out = out.select(
        "row", "text",
        F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", BLANK_RUN, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.split("text", "\n").alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    out = _repeated_words(out, repeat_window)
    spoken = F.filter("lines", lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    out = out.withColumn("spoken", spoken).withColumn(
        "good", F.filter("lines", lambda x: ~_line_fails(x, max_punctuation, boilerplate_words)))
    out = out.select(
        "row", "n_words", "word_chars", "n_symbols", "n_repeat_words",
        (F.size("spoken") - F.size(F.array_distinct("spoken"))).cast("long").alias("n_dup_lines"),
        F.array_join("good", "\n").alias("clean_text"),
        ((F.col("n_words") < min_words)
         | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))).alias("base_failed"),
    )
    left = F.length(F.regexp_replace("clean_text", BLANK_RUN, ""))
    out = out.withColumn(
        "lost", F.when(F.col("word_chars") == 0, 0.0).otherwise(1 - left / F.col("word_chars")))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))


def _line_fails(line: Column, max_punctuation: float, boilerplate_words: int) -> Column:
    """Whether a line breaks the punctuation, the navigation or the boilerplate rule."""
    chars = F.length(F.regexp_replace(line, BLANK_RUN, ""))
    marks = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]+", ""))
    words = F.size(F.split(line, " "))
    noisy = (marks > 3) & (marks > max_punctuation * chars)
    menu = F.regexp_count(line, F.lit(MENU_SEPARATOR))
    return (noisy
            | (line.contains(" ") & (menu >= 2) & (menu * 5 >= words))
            | ((words <= boilerplate_words) & line.rlike(BOILERPLATE)))


def _repeated_words(df: DataFrame, window: int) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows whose hash occurs twice or more in the text.

    Hashes of 2, 4, 8 words come from pairs of half-length hashes. Only texts in which some
    window repeats pay for sorting the windows.
    """
    step = 1
    while step < window:
        df = df.withColumn("hashes", F.zip_with(
            "hashes", F.slice("hashes", F.lit(step + 1), F.size("hashes")), lambda a, b: F.xxhash64(a, b)))
        step *= 2
    df = df.withColumn("hashes", F.slice(
        "hashes", F.lit(1), F.greatest(F.col("n_words") - (window - 1), F.lit(0)).cast("int")))
    placed = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn(
        "placed", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), placed)).drop("hashes")
    pairs = F.zip_with("placed", F.slice("placed", F.lit(2), F.size("placed")), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    df = df.withColumn("starts", starts).drop("placed")
    covered = F.zip_with("starts", F.slice("starts", F.lit(2), F.size("starts")), lambda a, b: F.coalesce(
        F.least(b - a, F.lit(window)), F.lit(window)))
    return df.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))
    ).drop("starts")
