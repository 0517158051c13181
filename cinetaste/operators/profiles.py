"""Taste profiles for every user at once.

A profile is one row per user who has at least one current rating.  Vector
families are signed weighted means ``sum(w x) / sum(|w|)``, summed by user inside
every task before the shuffle, however many films the heaviest account has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..functions import constants as K
from ..functions.vectors import array_sum_agg, lit_array, zeros

# (feature column, profile column) for the six taste vectors.
TASTE_FAMILIES = [
    ("keyword_vec", "keyword_taste"),
    ("genre_vec", "genre_taste"),
    ("director_vec", "director_taste"),
    ("actor_vec", "actor_taste"),
    ("decade_vec", "decade_taste"),
    ("lang_vec", "language_taste"),
]

_EPS = 1e-9

#: Users whose sums a task holds at once, which takes 5 KB each with all families.
USERS_AT_ONCE = 20_000

#: Rows whose vectors a task multiplies at once.
ROWS_AT_ONCE = 2000


def rating_users(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id").distinct()


def interaction_weights(ratings: DataFrame, watch_state: DataFrame, films: DataFrame) -> DataFrame:
    """``(rating - 50) / 50`` per rated catalog film; 0.3 per listed, unrated catalog film."""
    catalog_ids = films.select("film_id")
    rated = ratings.join(catalog_ids, "film_id", "left_semi").select(
        "user_id", "film_id",
        ((F.col("rating") - F.lit(K.LIKE_THRESHOLD)) / F.lit(50.0)).alias("weight"),
        F.lit("rating").alias("source"),
    )
    listed = (
        watch_state.join(catalog_ids, "film_id", "left_semi")
        .join(ratings.select("user_id", "film_id"), ["user_id", "film_id"], "left_anti")
        .select("user_id", "film_id", F.lit(K.WATCHLIST_WEIGHT).alias("weight"),
                F.lit("watchlist").alias("source"))
    )
    return rated.unionByName(listed)


def weighted_sums(rows: DataFrame, widths: dict[str, int], users_at_once: int = USERS_AT_ONCE,
                  rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Per user, the sum of ``weight`` times each of the vectors that ``widths`` names; null vectors add nothing.

    Tasks multiply and add whole blocks of vectors; Spark then adds up what they found for each user.
    """
    names, ends = list(widths), np.cumsum([0, *widths.values()])
    id_type = rows.schema["user_id"].dataType

    def sums(batches):
        place, total, kind = {}, np.zeros((max(users_at_once, rows_at_once), ends[-1])), to_arrow_type(id_type)

        def found():
            users = pa.array(list(place), kind)
            for a in range(0, len(users), 1000):
                part = total[a:min(a + 1000, len(users))]
                lists = [pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * (y - x), part[:, x:y].ravel())
                         for x, y in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([users.slice(a, len(part)), *lists], ["user_id", *names])

        for batch in (b.slice(a, rows_at_once) for b in batches for a in range(0, len(b), rows_at_once)):
            if len(place) + len(batch) > users_at_once:
                yield from found()
                place, total = {}, np.zeros_like(total)
            order = np.argsort(batch["user_id"].to_numpy(), kind="stable")
            users, first = np.unique(batch["user_id"].to_numpy()[order], return_index=True)
            at, weight = [place.setdefault(u, len(place)) for u in users.tolist()], batch["weight"].to_numpy()[order, None]
            for name, x, y in zip(names, ends, ends[1:]):
                vectors = batch[name].flatten().to_numpy().reshape(len(batch), y - x)
                if y > x:
                    total[at, x:y] += np.add.reduceat(vectors[order] * weight, first, axis=0)
        if place:
            yield from found()

    vectors = [F.coalesce(name, zeros(width)).alias(name) for name, width in widths.items()]
    schema = T.StructType([rows.schema["user_id"], *(T.StructField(name, T.ArrayType(T.DoubleType())) for name in names)])
    partial = rows.where("user_id is not null").select("user_id", F.col("weight").cast("double").alias("weight"), *vectors).mapInArrow(sums, schema)
    return partial.groupBy("user_id").agg(*[array_sum_agg(F.col(name)).alias(name) for name in names])


def taste_vectors(users: DataFrame, weights: DataFrame, features: DataFrame,
                  families: list[tuple[str, str]], widths: dict[str, int]) -> DataFrame:
    """Signed weighted mean per family; zeros without rows or when ``sum|w| < 1e-9``."""
    # Weights times their signs add up to the divisor.
    joined = weights.join(features.select("film_id", *[f for f, _ in families]), "film_id").withColumn("_d", F.array(F.signum("weight")))
    agg = weighted_sums(joined, {f: widths[f] for f, _ in families} | {"_d": 1}).withColumn("_d", F.col("_d")[0])
    ok = F.coalesce(F.col("_d"), F.lit(0.0)) >= F.lit(_EPS)
    return users.join(agg, "user_id", "left").select(
        "user_id",
        *[F.when(ok, F.transform(F.col(f), lambda x: x / F.col("_d"))).otherwise(zeros(widths[f])).alias(o)
          for f, o in families],
    )


def scalar_preferences(users: DataFrame, ratings: DataFrame, features: DataFrame) -> DataFrame:
    """Weighted mean runtime and popularity over ratings above 50; 0 without any."""
    liked = ratings.where(F.col("rating") > K.LIKE_THRESHOLD).select(
        "user_id", "film_id", ((F.col("rating") - F.lit(50)) / F.lit(50.0)).alias("w"))
    j = liked.join(features.select("film_id", "runtime_score", "popularity_score"), "film_id")
    agg = j.groupBy("user_id").agg(
        F.sum(F.col("w") * F.col("runtime_score")).alias("_r"),
        F.sum(F.col("w") * F.col("popularity_score")).alias("_p"),
        F.sum("w").alias("_w"),
    )
    return users.join(agg, "user_id", "left").select(
        "user_id",
        F.coalesce(F.try_divide("_r", "_w"), F.lit(0.0)).alias("runtime_pref"),
        F.coalesce(F.try_divide("_p", "_w"), F.lit(0.0)).alias("popularity_pref"),
    )


def contra_vector(users: DataFrame, ratings: DataFrame, dismissed: DataFrame,
                  features: DataFrame, width: int, col: str = "keyword_vec") -> DataFrame:
    """Plain mean keyword vector over disliked (rating <= 30) and dismissed films.

    A film both disliked and dismissed counts twice (union without distinct).
    """
    bad = ratings.where(F.col("rating") <= K.DISLIKE_THRESHOLD).select("user_id", "film_id").unionByName(
        dismissed.select("user_id", "film_id"))
    j = bad.join(features.select("film_id", col), "film_id").select("user_id", F.lit(1.0).alias("weight"), col, F.array(F.lit(1.0)).alias("_n"))
    agg = weighted_sums(j, {col: width, "_n": 1}).select("user_id", F.col(col).alias("_s"), F.col("_n")[0].alias("_n"))
    return users.join(agg, "user_id", "left").select(
        "user_id",
        F.when(F.col("_n") > 0, F.transform("_s", lambda x: x / F.col("_n")))
        .otherwise(zeros(width)).alias("contra_vec"),
    )


def implicit_mood(users: DataFrame, moods: DataFrame) -> DataFrame:
    """Share of each valid mood (exact case) among a user's current tags."""
    counts = moods.where(F.col("mood").isin(K.MOODS)).groupBy("user_id").agg(
        *[F.count(F.when(F.col("mood") == m, 1)).alias(f"_c{i}") for i, m in enumerate(K.MOODS)],
        F.count(F.lit(1)).alias("_n"),
    )
    return users.join(counts, "user_id", "left").select(
        "user_id",
        F.when(F.col("_n") > 0, F.array(*[F.col(f"_c{i}") / F.col("_n") for i in range(len(K.MOODS))]))
        .otherwise(zeros(len(K.MOODS))).alias("mood_share"),
    )


def rating_counts(users: DataFrame, ratings: DataFrame) -> DataFrame:
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_count"))
    return users.join(counts, "user_id", "left").select(
        "user_id", F.coalesce("rating_count", F.lit(0)).cast("long").alias("rating_count"))


def user_profiles(ratings: DataFrame, moods: DataFrame, dismissed: DataFrame, watch_state: DataFrame,
                  films: DataFrame, features: DataFrame, widths: dict[str, int],
                  users: DataFrame | None = None) -> DataFrame:
    """One profile row per rating user (optionally restricted to ``users``)."""
    u = rating_users(ratings)
    if users is not None:
        u = u.join(users.select("user_id").distinct(), "user_id", "left_semi")
        ratings = ratings.join(u, "user_id", "left_semi")
        moods = moods.join(u, "user_id", "left_semi")
        dismissed = dismissed.join(u, "user_id", "left_semi")
        watch_state = watch_state.join(u, "user_id", "left_semi")
    weights = interaction_weights(ratings, watch_state, films)
    tv = taste_vectors(u, weights, features, TASTE_FAMILIES, widths)
    return (
        tv.join(scalar_preferences(u, ratings, features), "user_id")
        .join(implicit_mood(u, moods), "user_id")
        .join(contra_vector(u, ratings, dismissed, features, widths["keyword_vec"]), "user_id")
        .join(rating_counts(u, ratings), "user_id")
    )


def profile_fingerprint(ratings: DataFrame, moods: DataFrame, dismissed: DataFrame) -> DataFrame:
    """MD5 of ``id:rating``..., then ``id:moodA,moodB``..., then ``d:id``..., ids ascending.

    The string covers one user's current state (at most one entry per film), so the
    per-user lists are bounded by the catalog, not by the length of the event log.
    """
    def joined(arr: Column) -> Column:
        return F.array_join(arr, "")

    r = ratings.groupBy("user_id").agg(joined(F.transform(
        F.array_sort(F.collect_list(F.struct("film_id", "rating"))),
        lambda x: F.concat(x["film_id"].cast("string"), F.lit(":"), x["rating"].cast("string")))).alias("_r"))
    per_film = moods.groupBy("user_id", "film_id").agg(
        F.array_join(F.array_sort(F.collect_list("mood")), ",").alias("_ms"))
    m = per_film.groupBy("user_id").agg(joined(F.transform(
        F.array_sort(F.collect_list(F.struct("film_id", "_ms"))),
        lambda x: F.concat(x["film_id"].cast("string"), F.lit(":"), x["_ms"]))).alias("_m"))
    d = dismissed.groupBy("user_id").agg(joined(F.transform(
        F.array_sort(F.collect_list("film_id")),
        lambda x: F.concat(F.lit("d:"), x.cast("string")))).alias("_d"))
    users = (ratings.select("user_id").unionByName(moods.select("user_id"))
             .unionByName(dismissed.select("user_id")).distinct())
    return (
        users.join(r, "user_id", "left").join(m, "user_id", "left").join(d, "user_id", "left")
        .select("user_id", F.md5(F.concat(F.coalesce("_r", F.lit("")), F.coalesce("_m", F.lit("")),
                                          F.coalesce("_d", F.lit("")))).alias("fingerprint"))
    )


def tier_of(count: Column) -> Column:
    out = F.lit(K.TIERS[0][0])
    for name, low, _ in K.TIERS[1:]:
        out = F.when(count >= low, F.lit(name)).otherwise(out)
    return out


def weights_of(tier: Column) -> Column:
    out = lit_array(K.TIERS[0][2])
    for name, _, w in K.TIERS[1:]:
        out = F.when(tier == name, lit_array(w)).otherwise(out)
    return out


def tier_weights(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Experience tier by rating count and that tier's eleven ranking weights."""
    counts = rating_counts(users, ratings)
    return counts.select("user_id", "rating_count", tier_of(F.col("rating_count")).alias("tier")) \
        .withColumn("weights", weights_of(F.col("tier")))
