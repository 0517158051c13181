"""Per-film feature families: index, sparse incidences, TF-IDF, encodings and scores.

Sparse matrices stay in long form ``(film_id, term, value)``; dense families are
one ``array<double>`` or ``double`` per film.  Catalog-wide constants (film
count, min/max, median) are one-row aggregates; only those scalars reach the
driver.  Small dimension tables (genres, the 19 top languages) are joined by
broadcast because their size is fixed by the vocabulary, not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.vectors import array_sum_agg, onehot, scale, zeros
from .ordering import exact_percentiles, global_positions


def dense_index(films: DataFrame) -> DataFrame:
    """``row_index``: number of films with a smaller ``film_id`` (0..N-1, no gaps)."""
    return global_positions(films.select("film_id"), ["film_id"], out="row_index").select(
        "film_id", F.col("row_index").cast("long"))


def _catalog_edges(edges: DataFrame, films: DataFrame) -> DataFrame:
    return edges.join(films.select("film_id"), "film_id", "left_semi")


def incidence(edges: DataFrame, films: DataFrame, term: str) -> DataFrame:
    """Count of edges per ``(film_id, term)`` for catalog films; repeated rows add up."""
    return (
        _catalog_edges(edges, films)
        .groupBy("film_id", term)
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
    )


def director_incidence(films: DataFrame, crew: DataFrame) -> DataFrame:
    """Director credits (job exactly ``Director``) per film and person."""
    directors = crew.where(F.col("job") == "Director").select("film_id", "person_id")
    return incidence(directors, films, "person_id")


def actor_incidence(films: DataFrame, cast: DataFrame) -> DataFrame:
    """Top-billed credits (``cast_order < 5``; null order excluded) per film and person."""
    billed = cast.where(F.col("cast_order") < 5).select("film_id", "person_id")
    return incidence(billed, films, "person_id")


def keyword_idf(films: DataFrame, film_keywords: DataFrame) -> DataFrame:
    """Smoothed IDF per keyword: ``ln((1 + N) / (1 + df)) + 1``; N counts every film."""
    n = films.select("film_id").count()
    df = (
        _catalog_edges(film_keywords, films)
        .groupBy("keyword_id")
        .agg(F.countDistinct("film_id").alias("df"))
    )
    return df.select(
        "keyword_id",
        (F.log((F.lit(1.0) + F.lit(float(n))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )


def keyword_tfidf(films: DataFrame, film_keywords: DataFrame,
                  idf: DataFrame | None = None) -> DataFrame:
    """TF-IDF per (film, keyword), L2-normalized per film."""
    idf = idf if idf is not None else keyword_idf(films, film_keywords)
    tf = (
        _catalog_edges(film_keywords, films)
        .repartition("film_id")
        .groupBy("film_id", "keyword_id")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    # The IDF table has one row per keyword; AQE broadcasts it when it is small.
    w = tf.join(idf, "keyword_id").withColumn("w", F.col("tf") * F.col("idf"))
    per_film = Window.partitionBy("film_id")
    return w.select(
        "film_id", "keyword_id",
        (F.col("w") / F.sqrt(F.sum(F.col("w") * F.col("w")).over(per_film))).alias("weight"),
    )


def genre_vocabulary(genres: DataFrame) -> DataFrame:
    """Slot of each known genre, in ascending ``genre_id`` order (a fixed lookup table)."""
    return genres.select(
        "genre_id",
        (F.row_number().over(Window.orderBy("genre_id")) - 1).alias("slot"),
    )


def genre_multihot(films: DataFrame, film_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """0/1 vector per film, one slot per known genre; unknown genre ids are ignored."""
    width = genres.count()
    slots = (
        film_genres.join(F.broadcast(genre_vocabulary(genres)), "genre_id")
        .groupBy("film_id")
        .agg(F.collect_set("slot").alias("_slots"))
    )
    return (
        films.select("film_id")
        .join(slots, "film_id", "left")
        .select(
            "film_id",
            F.transform(
                F.sequence(F.lit(0), F.lit(max(width, 1) - 1)),
                lambda i: F.when(F.coalesce(F.array_contains("_slots", i), F.lit(False)),
                                 F.lit(1.0)).otherwise(F.lit(0.0)),
            ).alias("genre_vec") if width > 0 else F.array().cast("array<double>").alias("genre_vec"),
        )
    )


def decade_slot(release_date) -> F.Column:
    head = F.substring(release_date, 1, 4)
    year = F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))
    return (
        F.when(year.isNull(), F.lit(14))
        .when(year < 1900, F.lit(13))
        .when(year >= 2030, F.lit(14))
        .otherwise(F.floor((year - F.lit(1900)) / F.lit(10)).cast("int"))
    )


def decade_onehot(films: DataFrame) -> DataFrame:
    """Release decade: slots 0-12 for 1900s-2020s, 13 before 1900, 14 unknown or later."""
    slot = decade_slot(F.col("release_date"))
    return films.select("film_id", slot.alias("slot")).select(
        "film_id", "slot", onehot(F.col("slot"), K.DECADE_WIDTH).alias("decade_vec"))


def top_languages(films: DataFrame, top_n: int = K.LANGUAGE_WIDTH - 1) -> DataFrame:
    """The ``top_n`` commonest non-null language codes with their slot (count desc, code asc)."""
    counts = (
        films.where(F.col("original_language").isNotNull())
        .groupBy("original_language")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = counts.orderBy(F.desc("n"), F.asc("original_language")).limit(top_n)
    # At most top_n rows: ranking them in one window is free.
    return top.select(
        F.col("original_language"),
        (F.row_number().over(Window.orderBy(F.desc("n"), F.asc("original_language"))) - 1)
        .cast("int").alias("slot"),
    )


def language_onehot(films: DataFrame, width: int = K.LANGUAGE_WIDTH) -> DataFrame:
    """One-hot over the ``width - 1`` commonest languages; the last slot takes the rest."""
    top = top_languages(films, width - 1)
    return (
        films.select("film_id", "original_language")
        .join(F.broadcast(top), "original_language", "left")
        .select("film_id", F.coalesce("slot", F.lit(width - 1)).cast("int").alias("slot"))
        .select("film_id", "slot", onehot(F.col("slot"), width).alias("lang_vec"))
    )


def runtime_norm(films: DataFrame) -> DataFrame:
    """``min(runtime / 360, 1)`` for positive runtimes, else 0."""
    score = F.when(F.col("runtime") > 0,
                   F.least(F.col("runtime") / F.lit(K.RUNTIME_CAP), F.lit(1.0))).otherwise(F.lit(0.0))
    return films.select("film_id", score.alias("runtime_score"))


def _minmax(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def popularity_norm(films: DataFrame) -> DataFrame:
    """``ln(1 + popularity)`` (0 unless positive), min-max scaled over the catalog."""
    p = films.select(
        "film_id",
        F.when(F.col("popularity") > 0, F.log1p("popularity")).otherwise(F.lit(0.0)).alias("p"),
    )
    lo, hi = _minmax(p, "p")
    if lo is None or hi - lo <= 1e-9:
        return p.select("film_id", F.lit(0.0).alias("popularity_score"))
    return p.select("film_id", ((F.col("p") - F.lit(lo)) / F.lit(hi - lo)).alias("popularity_score"))


def bayesian_quality(films: DataFrame) -> DataFrame:
    """Vote-damped rating ``(v R + m C) / (v + m)``, min-max scaled over all films.

    ``m`` is the exact median vote count and ``C`` the mean vote average, both over
    voted films.  No voted film, or no spread, gives 0 everywhere.
    """
    base = films.select(
        "film_id",
        F.coalesce(F.col("vote_count"), F.lit(0)).cast("double").alias("v"),
        F.coalesce(F.col("vote_average"), F.lit(0.0)).alias("r"),
    )
    voted = base.where(F.col("v") > 0)
    stats = voted.agg(F.count(F.lit(1)).alias("n"), F.avg("r").alias("c")).first()
    if not stats["n"]:
        return base.select("film_id", F.lit(0.0).alias("quality"))
    m = exact_percentiles(voted, [], "v", {"median": 0.5}).first()["median"]
    c = stats["c"]
    raw = base.select(
        "film_id",
        ((F.col("v") * F.col("r") + F.lit(m * c)) / (F.col("v") + F.lit(m))).alias("raw"),
    )
    lo, hi = _minmax(raw, "raw")
    if lo is None or not math.isfinite(hi - lo) or hi - lo <= 0:
        return raw.select("film_id", F.lit(0.0).alias("quality"))
    return raw.select("film_id", ((F.col("raw") - F.lit(lo)) / F.lit(hi - lo)).alias("quality"))


def fold_in(docs: DataFrame, model: DataFrame, width: int) -> DataFrame:
    """Films placed in a stored keyword space: ``film_id, known_keywords, vec``, one row per film of ``docs``.

    ``docs`` lists each film's ``keyword_ids``. The weight of a keyword is how often it is listed times
    its stored IDF, and a film's weights have length 1. Null ids and ids that ``model`` lacks don't count.
    """
    counts = docs.select("film_id", F.explode("keyword_ids").alias("keyword_id")).groupBy("film_id", "keyword_id").agg(
        F.count(F.lit(1)).alias("tf"))
    weighted = counts.join(model, "keyword_id").withColumn("w", F.col("tf") * F.col("idf"))
    placed = weighted.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"),
        array_sum_agg(scale(F.col("loadings"), F.col("w"))).alias("sum"))
    return docs.select("film_id").join(placed, "film_id", "left").select(
        "film_id", F.coalesce("n", F.lit(0)).alias("known_keywords"),
        F.coalesce(F.transform("sum", lambda x: x / F.col("length")), zeros(width)).alias("vec"))


def kept_variance(cells: DataFrame, term: str, value: str, vectors: DataFrame, n: int, width: int) -> DataFrame:
    """``terms, components, explained``: variance of projected columns over that of the input's columns.

    ``cells`` holds the non-zero values of a matrix with ``n`` rows; ``vectors`` has its projected rows.
    """
    columns = cells.groupBy(term).agg(F.sum(value).alias("s"), F.sum(F.col(value) * F.col(value)).alias("q"))
    whole = columns.agg(F.count("*").alias("terms"), F.sum(F.col("q") / n - (F.col("s") / n) ** 2).alias("all"))
    # A group key, because the vector sum of no rows at all is an error.
    sums = vectors.where(F.size("vec") > 0).groupBy(F.lit("all")).agg(array_sum_agg(F.col("vec")).alias("s"), F.sum(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x * x)).alias("q"))
    kept = sums.select((F.col("q") / n - F.aggregate("s", F.lit(0.0), lambda a, x: a + (x / n) ** 2)).alias("kept"))
    # One row on the left, at most one on the right.
    return whole.join(kept, F.lit(True), "left").select(
        "terms", F.lit(width).alias("components"),
        F.when(F.col("all") > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("kept") / F.col("all")))).otherwise(0.0).alias("explained"))
