"""Candidate retrieval: catalog filters, discovery sorts, per-user pools and search.

Filters are plain predicates and semi joins over the catalog, so Catalyst pushes
them into the scans.  Per-user pools never cross users with the catalog: the
scanned list is the top 200 films of one global sort (a bounded top-k), shipped
to every user as a literal and filtered there by the few of them that the user has seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import constants as K
from .ordering import global_positions


def release_date(col: str = "release_date") -> Column:
    """The date read as ``yyyy-MM-dd``; anything else is null."""
    return F.to_date(F.try_to_timestamp(F.col(col), F.lit("yyyy-MM-dd")))


def postered(films: DataFrame) -> DataFrame:
    return films.where(F.col("poster_path").isNotNull() & (F.col("poster_path") != ""))


# --- filters -----------------------------------------------------------------------------


def filter_genres_all(films: DataFrame, film_genres: DataFrame, genres: DataFrame,
                      names: list[str]) -> DataFrame:
    """Films carrying every resolved genre; no resolved name means no filter."""
    ids = [r["genre_id"] for r in genres.where(F.col("name").isin(list(names))).select("genre_id")
           .distinct().collect()]
    if not ids:
        return films.select("film_id")
    hits = (
        film_genres.where(F.col("genre_id").isin(ids))
        .groupBy("film_id").agg(F.countDistinct("genre_id").alias("_n"))
        .where(F.col("_n") == len(ids))
    )
    return films.select("film_id").join(hits, "film_id", "left_semi")


def range_predicate(year_from: int = 1900, year_to: int = 2026, runtime_min: int = 0,
                    runtime_max: int = 360, rating_min: float = 0.0, rating_max: float = 10.0,
                    min_votes: int = K.MIN_VOTES) -> Column:
    """The active range predicates; full-range bounds are left out (nulls then pass them)."""
    pred = F.col("vote_count") >= F.lit(min_votes)
    d = release_date()
    if year_from > 1900:
        pred = pred & (d >= F.make_date(F.lit(year_from), F.lit(1), F.lit(1)))
    if year_to < 2026:
        pred = pred & (d <= F.make_date(F.lit(year_to), F.lit(12), F.lit(31)))
    if (runtime_min, runtime_max) != (0, 360):
        pred = pred & F.col("runtime").between(runtime_min, runtime_max)
    if (rating_min, rating_max) != (0, 10):
        pred = pred & F.col("vote_average").between(rating_min, rating_max)
    # Used as a filter: a null (missing value) drops the row like false, and the bare
    # comparisons reach the Parquet scan as pushed filters.
    return pred


def filter_ranges(films: DataFrame, **bounds) -> DataFrame:
    return films.where(range_predicate(**bounds)).select("film_id")


def top_keywords(film_keywords: DataFrame, n: int = 3) -> list[int]:
    """The ``n`` keyword ids with the most edges (ties to the smaller id)."""
    top = (film_keywords.groupBy("keyword_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "keyword_id").limit(n).collect())
    return [r["keyword_id"] for r in top]


def filter_keywords_any(films: DataFrame, film_keywords: DataFrame, keyword_ids: list[int]) -> DataFrame:
    """Films tagged with any selected keyword; an empty selection passes every film."""
    if not keyword_ids:
        return films.select("film_id")
    edges = film_keywords.where(F.col("keyword_id").isin([int(k) for k in keyword_ids]))
    return films.select("film_id").join(edges, "film_id", "left_semi")


def language_codes(prefs: DataFrame, locales: DataFrame) -> DataFrame:
    """Per user, the language code their language preference names (null: no filter)."""
    langs = locales.where(F.col("kind") == "language").select(
        F.col("english_name").alias("language"), F.col("code")).dropDuplicates(["language"])
    return prefs.select("user_id", "language").join(F.broadcast(langs), "language", "left").select(
        "user_id", F.when(F.col("language") != "Any", F.col("code")).alias("code"))


def filter_language(prefs: DataFrame, locales: DataFrame, films: DataFrame) -> DataFrame:
    """Per user: resolved code and how many films pass it (all films when null)."""
    total = films.count()
    per_code = films.groupBy(F.col("original_language").alias("code")).agg(
        F.count(F.lit(1)).alias("_n"))
    return language_codes(prefs, locales).join(per_code, "code", "left").select(
        "user_id", "code",
        F.when(F.col("code").isNull(), F.lit(total)).otherwise(F.coalesce("_n", F.lit(0)))
        .cast("long").alias("matching_films"))


def filter_certification(details: DataFrame, certification: str = "12", country: str = "DE") -> DataFrame:
    """Films whose release entry for ``country`` has exactly this certification."""
    has = F.exists(
        F.coalesce(F.col("release_dates"), F.array()),
        lambda e: (e["iso_3166_1"] == F.lit(country)) & F.exists(
            F.coalesce(e["release_dates"], F.array()),
            lambda r: r["certification"] == F.lit(certification)),
    )
    return details.where(F.coalesce(has, F.lit(False))).select("film_id")


def filter_providers(subscriptions: DataFrame, user_country: DataFrame, offers: DataFrame) -> DataFrame:
    """Per subscribed user: films one of their providers streams flat-rate in their country."""
    subs = subscriptions.select("user_id", "provider_id").distinct()
    users = subs.select("user_id").distinct().join(user_country.select("user_id", "country"), "user_id", "left")
    hits = (
        subs.join(users, "user_id")
        .join(offers.select("film_id", "country", "provider_id"), ["country", "provider_id"])
        .groupBy("user_id").agg(F.countDistinct("film_id").alias("_n"))
    )
    return users.join(hits, "user_id", "left").select(
        "user_id", "country", F.coalesce("_n", F.lit(0)).cast("long").alias("matching_films"))


# --- sorts, pools and fallbacks ----------------------------------------------------------


def sort_value(sort: str) -> Column:
    if sort == "popularity":
        return F.col("popularity")
    if sort == "vote_average":
        return F.col("vote_average")
    if sort == "release_date":
        return release_date()
    raise ValueError(f"unknown sort {sort!r}")


def sort_candidates(films: DataFrame, sort: str = "popularity") -> DataFrame:
    """Global rank from 1 by the sort value descending (nulls last), ties by film id."""
    v = films.select("film_id", sort_value(sort).alias("_v"))
    ranked = global_positions(v, [F.col("_v").desc_nulls_last(), F.col("film_id").asc()], out="_p")
    return ranked.select("film_id", (F.col("_p") + 1).cast("long").alias("rank"))


def scan_list(films: DataFrame, n: int = K.MAX_PAGES * K.PAGE_SIZE, sort: str = "popularity",
              min_votes: int = K.MIN_VOTES, predicate: Column | None = None) -> list[tuple[int, int]]:
    """The first ``n`` films of a discovery sort: ``(place, film_id)`` with place from 1.

    A top-``n`` of one global sort, computed with a distributed take-ordered; its
    size is the parameter ``n``, so it is safe to hand to every user.
    """
    cond = F.col("vote_count") >= F.lit(min_votes)
    if predicate is not None:
        cond = cond & predicate
    rows = (films.where(cond).select("film_id", sort_value(sort).alias("_v"))
            .orderBy(F.col("_v").desc_nulls_last(), F.col("film_id").asc()).limit(n).collect())
    return [(i + 1, r["film_id"]) for i, r in enumerate(rows)]


def seen_films(ratings: DataFrame, dismissed: DataFrame, watch_state: DataFrame) -> DataFrame:
    """(user, film) pairs a user has rated, dismissed or listed."""
    return (ratings.select("user_id", "film_id")
            .unionByName(dismissed.select("user_id", "film_id"))
            .unionByName(watch_state.select("user_id", "film_id"))
            .distinct())


def unseen(users: DataFrame, films: DataFrame, seen: DataFrame, scanned: list[tuple[int, int]],
           most: int) -> DataFrame:
    """Per user, the first ``most`` postered films of a scanned list that the user has not seen.

    The history is cut down to the scanned films before it is grouped, so a user brings at most that
    many ids, and the list is filtered inside the user's one row. Returns ``place``, the film's place
    in the scanned list, and ``position`` among the user's films, both from 1.
    """
    ids = [f for _, f in scanned]
    shown = {r["film_id"] for r in postered(films).where(F.col("film_id").isin(ids)).select("film_id").collect()}
    listed = F.array(*[F.struct(F.lit(p).alias("place"), F.lit(f).cast("long").alias("film_id"))
                       for p, f in scanned if f in shown]).cast("array<struct<place:int,film_id:bigint>>")
    mine = seen.where(F.col("film_id").isin(ids)).groupBy("user_id").agg(F.collect_set("film_id").alias("_seen"))
    rest = F.filter(listed, lambda s: ~F.array_contains(F.coalesce("_seen", F.array().cast("array<bigint>")), s["film_id"]))
    return users.select("user_id").join(mine, "user_id", "left").select(
        "user_id", F.posexplode(F.slice(rest, 1, most)).alias("_at", "_s")).select(
        "user_id", "_s.film_id", (F.col("_at") + 1).alias("position"), "_s.place")


def candidate_pool(users: DataFrame, films: DataFrame, seen: DataFrame, pages: int = 1,
                   scanned: list[tuple[int, int]] | None = None) -> DataFrame:
    """Per user, the first ``pages * 20`` unseen, postered films of the scanned list."""
    return unseen(users, films, seen, scanned if scanned is not None else scan_list(films), pages * K.PAGE_SIZE)


def fallback_candidates(users_without: DataFrame, films: DataFrame, seen: DataFrame,
                        n: int = K.PAGE_SIZE) -> DataFrame:
    """The ``n`` most popular well-voted films minus seen and posterless, no refill."""
    return unseen(users_without, films, seen, scan_list(films, n=n), n).select(
        "user_id", "film_id", F.col("place").alias("position"))


# --- search --------------------------------------------------------------------------------


def _match_class(text: Column, q: str) -> Column:
    return (F.when(text == F.lit(q), F.lit(0))
            .when(F.startswith(text, F.lit(q)), F.lit(1))
            .otherwise(F.lit(2)))


def search_titles(films: DataFrame, query: str, page: int = 1) -> DataFrame:
    """One page (20) of case-insensitive title matches: exact, prefix, then the rest."""
    q = (query or "").lower()
    spark = films.sparkSession
    if not q:
        return spark.createDataFrame([], "film_id bigint, rank bigint")
    t = F.lower(F.col("title"))
    hits = (postered(films).where(F.col("title").isNotNull() & (F.col("title") != "") & F.contains(t, F.lit(q)))
            .select("film_id", "popularity", _match_class(t, q).alias("_c")))
    order = [F.col("_c").asc(), F.col("popularity").desc_nulls_last(), F.col("film_id").asc()]
    top = hits.orderBy(*order).limit(page * K.PAGE_SIZE)
    # At most page * 20 rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") > (page - 1) * K.PAGE_SIZE).select("film_id", "rank")


def suggest_keywords(keywords: DataFrame, query: str, chosen: list[int] | None = None) -> DataFrame:
    """First page (20) of keyword matches for a trimmed query, minus chosen ids."""
    import re

    q = re.sub(r"^\s+|\s+$", "", query or "")
    spark = keywords.sparkSession
    if len(q) < 2:
        return spark.createDataFrame([], "keyword_id bigint, name string, rank int")
    ql = q.lower()
    n = F.lower(F.col("name"))
    hits = keywords.where(F.contains(n, F.lit(ql))).select(
        "keyword_id", "name", _match_class(n, ql).alias("_c"))
    order = [F.col("_c").asc(), F.col("name").asc(), F.col("keyword_id").asc()]
    top = hits.orderBy(*order).limit(K.PAGE_SIZE)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    if chosen:
        ranked = ranked.where(~F.col("keyword_id").isin([int(c) for c in chosen]))
    return ranked.select("keyword_id", "name", "rank")
