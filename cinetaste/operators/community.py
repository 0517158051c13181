"""Films that people with the same likes enjoy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import durable
from .ordering import global_positions
from .products import best_products

#: Users with more likes than this are compared as persons, not through pairs of their films.
PAIRED_LIKES = 500


def community_films(likes: DataFrame, seen: DataFrame, places: DataFrame, shown: DataFrame, k: int = 20,
                    paired_likes: int = PAIRED_LIKES) -> DataFrame:
    """``user_id, film_id, position, score``: each user's ``k`` best unseen films by the likes of others.

    A liked film supports another by the share of its likers who also like the other; a score is the mean
    support from all films that the user likes. ``likes`` and ``seen`` are pairs ``user_id, film_id``,
    ``places`` gives every film its ``rank`` for ties, and only films in ``shown`` are recommended.

    Two films are liked together by users with few likes, which are counted in pairs, and by users with
    very many, whose pairs would grow with the square of their likes. Those users' shares are computed
    per user and liker instead. Both kinds are terms of one product, so every like counts.
    """
    liked = durable(likes.join(places, "film_id").select("user_id", F.col("rank").alias("film")))
    per_user = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("_mine"))
    per_film = liked.groupBy("film").agg(F.count(F.lit(1)).alias("_likers"))
    share = durable(liked.join(per_user, "user_id").join(per_film, "film").select(
        "user_id", "film", (1 / (F.col("_mine") * F.col("_likers"))).alias("value")))
    # Terms are films, from 1, and users with very many likes, from -1 downwards.
    fans = global_positions(per_user.where(F.col("_mine") > paired_likes).select("user_id"), ["user_id"], out="_at").select(
        "user_id", (-1 - F.col("_at")).alias("fan"))
    of_fans = durable(liked.join(fans, "user_id").select("fan", "film"))
    to_fans = share.join(of_fans, "film").groupBy("user_id", F.col("fan").alias("term")).agg(F.sum("value").alias("value"))

    lists = liked.join(fans, "user_id", "left_anti").groupBy("user_id").agg(F.collect_list("film").alias("films"))
    together = (lists.select("films", F.explode("films").alias("term")).select("term", F.explode("films").alias("film"))
                .groupBy("term", "film").agg(F.count(F.lit(1)).cast("double").alias("value")))
    open_films = places.join(shown.select("film_id"), "film_id", "left_semi").select(F.col("rank").alias("film"))
    right = together.unionByName(of_fans.select(F.col("fan").alias("term"), "film", F.lit(1.0).alias("value"))).join(
        open_films, "film", "left_semi")
    left = share.select("user_id", F.col("film").alias("term"), "value").unionByName(to_fans)
    best = best_products(durable(left.withColumnRenamed("user_id", "row")), durable(right.withColumnRenamed("film", "col")),
                         seen.join(places, "film_id").select(F.col("user_id").alias("row"), F.col("rank").alias("col")), k)
    return best.join(places.withColumnRenamed("rank", "col"), "col").select(
        F.col("row").alias("user_id"), "film_id", F.col("rank").cast("int").alias("position"), F.col("value").alias("score"))
