"""Nested detail documents: latest per film, normalized rows and display fields.

After ``latest_documents`` there is one document per film, so nearly everything
here is row-local higher-order-function work on that document's arrays (no
shuffle); only catalog-wide rankings (providers per country) aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_documents(details: DataFrame) -> DataFrame:
    """The document with the latest ``fetched_at`` per film; ties to the larger ``fetch_id``.

    ``max_by`` keeps one document per film in each task's partial aggregate, so a
    film fetched many times is reduced before the shuffle.  Each column has its own
    aggregate: columns that a caller does not use are never read.
    """
    latest = F.struct("fetched_at", "fetch_id")
    return details.groupBy("film_id").agg(
        *[F.max_by(c, latest).alias(c) for c in details.columns if c != "film_id"])


def _crew(doc_crew: Column) -> Column:
    return F.coalesce(doc_crew, F.array())


def merged_crew(crew: Column, limit: int = 20) -> Column:
    """One entry per person id, jobs merged in first-seen order, top ``limit`` by popularity.

    Row-local: ids in first-appearance order, each person's entries gathered with
    ``filter``; the sort key is (popularity desc, first appearance).
    """
    ids = F.array_distinct(F.transform(crew, lambda c: c["id"]))

    def person(pid, i):
        mine = F.filter(crew, lambda c: c["id"].eqNullSafe(pid))
        first = F.element_at(mine, 1)
        jobs = F.array_join(F.array_distinct(F.filter(
            F.transform(mine, lambda c: c["job"]), lambda j: j.isNotNull() & (j != ""))), ", ")
        return F.struct(
            (-F.coalesce(first["popularity"], F.lit(0.0))).alias("_neg_pop"),
            i.alias("_seen"),
            pid.alias("person_id"),
            first["name"].alias("name"),
            jobs.alias("jobs"),
            F.coalesce(first["popularity"], F.lit(0.0)).alias("popularity"),
            first["profile_path"].alias("profile_path"),
        )

    ranked = F.array_sort(F.transform(ids, person))
    return F.slice(ranked, 1, limit)


def merge_crew(docs: DataFrame, limit: int = 20) -> DataFrame:
    """Per film, merged crew rows with their position from 1."""
    return docs.select("film_id", F.posexplode(merged_crew(_crew(F.col("credits.crew")), limit)).alias("p", "e")) \
        .select("film_id", F.col("e.person_id").alias("person_id"), (F.col("p") + 1).cast("int").alias("position"),
                F.col("e.name").alias("name"), F.col("e.jobs").alias("jobs"),
                F.col("e.popularity").alias("popularity"), F.col("e.profile_path").alias("profile_path"))


def normalize_details(docs: DataFrame, *more: str) -> DataFrame:
    """Stored detail rows: scalars plus id/name arrays in document order, and the columns ``more`` as they are."""
    cast20 = F.slice(F.coalesce(F.col("credits.cast"), F.array()), 1, 20)
    return docs.select(
        "film_id", "fetch_id",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        "runtime", "release_date",
        F.transform(F.coalesce("genres", F.array()), lambda g: g["id"]).alias("genre_ids"),
        F.transform(cast20, lambda c: c["name"]).alias("cast_names"),
        F.transform(cast20, lambda c: F.coalesce(c["order"], F.lit(99))).alias("cast_orders"),
        F.transform(merged_crew(_crew(F.col("credits.crew"))), lambda e: e["person_id"]).alias("crew_ids"),
        F.transform(F.coalesce("production_countries", F.array()), lambda c: c["iso_3166_1"]).alias("country_codes"),
        F.transform(F.coalesce("keywords", F.array()), lambda k: k["id"]).alias("keyword_ids"),
        *more,
    )


def stored_details(docs: DataFrame) -> DataFrame:
    """The normalized table kept for statistics: scalars, genre names, cast and crew entries."""
    cast20 = F.slice(F.coalesce(F.col("credits.cast"), F.array()), 1, 20)
    return docs.select(
        "film_id", "fetch_id", F.coalesce(F.col("title"), F.lit("")).alias("title"),
        "runtime", "release_date", "vote_average", "vote_count", "poster_path",
        F.transform(F.coalesce("genres", F.array()), lambda g: g["name"]).alias("genre_names"),
        F.transform(cast20, lambda c: F.struct(c["name"].alias("name"), c["profile_path"].alias("profile_path"),
                                               F.coalesce(c["order"], F.lit(99)).alias("order"))).alias("cast"),
        merged_crew(_crew(F.col("credits.crew"))).alias("crew"),
    )


def best_trailer(docs: DataFrame) -> DataFrame:
    """Official first, then newest ``published_at`` (as text, null lowest), then document order."""
    vids = F.coalesce(F.col("videos"), F.array())
    keyed = F.transform(vids, lambda v, i: F.struct(
        F.when(v["official"], F.lit(1)).otherwise(F.lit(0)).alias("_o"),
        v["published_at"].alias("_p"),
        (-i).alias("_i"),
        v["key"].alias("key"), v["official"].alias("official"), v["published_at"].alias("published_at"),
        ((v["site"] == "YouTube") & (v["type"] == "Trailer")).alias("_ok"),
    ))
    best = F.array_max(F.filter(keyed, lambda x: F.coalesce(x["_ok"], F.lit(False))))
    return docs.select("film_id", best.alias("b")).where(F.col("b").isNotNull()).select(
        "film_id", F.col("b.key").alias("key"), F.col("b.official").alias("official"),
        F.col("b.published_at").alias("published_at"))


def _iso_ok(s: Column) -> Column:
    """Whether the text begins with a whole date and parses as a timestamp; a time alone does not."""
    return s.rlike(r"^\d{4}-\d{2}-\d{2}") & F.try_to_timestamp(s).isNotNull()


def _fmt(s: Column) -> Column:
    """Full month name, unpadded day, year, from the date written in the string."""
    return F.date_format(F.try_to_timestamp(F.substring(s, 1, 10), F.lit("yyyy-MM-dd")), "MMMM d, yyyy")


def regional_release_date(docs: DataFrame, country: str = "CH") -> DataFrame:
    """Theatrical (type 3), else digital (4), else the country's first date, else global."""
    entry = F.get(F.filter(F.coalesce("release_dates", F.array()),
                           lambda e: e["iso_3166_1"] == F.lit(country)), 0)
    rels = F.coalesce(entry["release_dates"], F.array())

    def first_of(t):
        return F.get(F.filter(rels, lambda r: (r["type"] == t) & F.coalesce(_iso_ok(r["release_date"]), F.lit(False))), 0)

    t3, t4, t0 = first_of(3), first_of(4), F.get(rels, 0)
    regional = (
        F.when(t3.isNotNull(), _fmt(t3["release_date"]))
        .when(t4.isNotNull(), _fmt(t4["release_date"]))
        .when(F.coalesce(_iso_ok(t0["release_date"]), F.lit(False)), _fmt(t0["release_date"]))
    )
    g = F.col("release_date")
    parsed = F.to_date(F.try_to_timestamp(g, F.lit("yyyy-MM-dd")))
    global_ = F.when(g.isNull() | (g == ""), F.lit(None)).when(
        parsed.isNotNull(), F.date_format(parsed, "MMMM d, yyyy")).otherwise(g)
    return docs.select("film_id", F.coalesce(regional, global_).alias("display_date"))


def regional_offers(docs: DataFrame) -> DataFrame:
    """(film, country, flat-rate provider) with the country's watch link; repeats collapse."""
    per_country = docs.select("film_id", F.explode(F.col("watch_providers")).alias("country", "wp"))

    def first_seen(arr):
        return F.filter(arr, lambda x, i: ~F.exists(F.slice(arr, 1, i),
                                                    lambda y: y["provider_id"].eqNullSafe(x["provider_id"])))

    return per_country.select(
        "film_id", "country", F.col("wp.link").alias("link"),
        F.explode(first_seen(F.coalesce(F.col("wp.flatrate"), F.array()))).alias("p"),
    ).select("film_id", "country", F.col("p.provider_id").alias("provider_id"),
             F.col("p.provider_name").alias("provider_name"), "link")


def top_providers(docs: DataFrame, n: int = 30) -> DataFrame:
    """Per country, the first ``n`` providers by smallest display priority (missing 999)."""
    entries = docs.select(F.explode(F.col("watch_providers")).alias("country", "wp")).select(
        "country", F.explode(F.coalesce(F.col("wp.flatrate"), F.array())).alias("p"))
    pri = entries.groupBy("country", F.col("p.provider_id").alias("provider_id")).agg(
        F.coalesce(F.min("p.display_priority"), F.lit(999)).cast("int").alias("priority"))
    w = Window.partitionBy("country").orderBy("priority", "provider_id")
    return pri.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select("country", "provider_id", "priority", F.col("rank").cast("int"))


def runtime_text(r: Column) -> Column:
    h, m = F.floor(r / 60).cast("int"), (r % 60).cast("int")
    return (F.when(r.isNull() | (r <= 0), F.lit(None))
            .when(h > 0, F.format_string("%dh %dmin", h, m))
            .otherwise(F.format_string("%d min", m)))


def rating_band(vote_average: Column) -> Column:
    s = vote_average * 10
    return (F.when(vote_average.isNull(), F.lit(None)).when(s <= 20, 1).when(s <= 40, 2)
            .when(s <= 60, 3).when(s <= 80, 4).otherwise(5)).cast("int")


def film_cards(docs: DataFrame) -> DataFrame:
    crew = F.coalesce(F.col("credits.crew"), F.array())
    cast = F.coalesce(F.col("credits.cast"), F.array())
    reviews = F.coalesce(F.col("reviews"), F.array())
    return docs.select(
        "film_id",
        runtime_text(F.col("runtime")).alias("runtime_text"),
        F.transform(F.filter(crew, lambda c: c["job"] == "Director"), lambda c: c["name"]).alias("directors"),
        F.transform(F.slice(cast, 1, 5), lambda c: c["name"]).alias("cast"),
        F.transform(F.slice(reviews, 1, 3), lambda r: F.coalesce(r["author"], F.lit("Anonymous"))).alias("review_authors"),
        rating_band(F.col("vote_average")).alias("band"),
    )


def backfill_candidates(ratings: DataFrame, docs: DataFrame, films: DataFrame,
                        stored: DataFrame | None = None) -> DataFrame:
    """Rated films without stored details: whether a document exists and whether cataloged."""
    rated = ratings.select("film_id").distinct()
    if stored is not None:
        rated = rated.join(stored.select("film_id"), "film_id", "left_anti")
    has_doc = docs.select("film_id").distinct().withColumn("filled", F.lit(True))
    in_cat = films.select("film_id").distinct().withColumn("in_catalog", F.lit(True))
    return rated.join(has_doc, "film_id", "left").join(in_cat, "film_id", "left").select(
        "film_id", F.coalesce("filled", F.lit(False)).alias("filled"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))


def _flatrate_ids(offer: Column) -> Column:
    """The distinct provider ids of one country's flat-rate offer, ascending; null without an offer."""
    return F.array_sort(F.array_distinct(F.filter(F.transform(offer["flatrate"], lambda p: p["provider_id"]), lambda i: i.isNotNull())))


def watchlist_page(listing: DataFrame, docs: DataFrame, countries: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every listed film with the offers in its user's country, the watch link, runtime and trailer.

    The country's entry is picked out of the document's map by key, so other countries' offers are never
    unpacked. ``provider_ids`` is empty without an offer; films without a document keep their row.
    """
    trailers = best_trailer(docs).select("film_id", F.col("key").alias("trailer_key"))
    films = docs.select("film_id", runtime_text(F.col("runtime")).alias("runtime_text"), "watch_providers").join(
        trailers, "film_id", "left")
    # As many ids as there are providers at most.
    own = subscriptions.groupBy("user_id").agg(F.collect_set("provider_id").alias("own"))
    offer = F.try_element_at("watch_providers", "country")
    rows = (listing.select("user_id", "film_id", "position").join(countries.select("user_id", "country"), "user_id", "left")
            .join(own, "user_id", "left").join(films, "film_id", "left"))
    return rows.select(
        "user_id", "film_id", "position", "runtime_text", "trailer_key", offer["link"].alias("link"),
        F.coalesce(_flatrate_ids(offer), F.array().cast("array<int>")).alias("provider_ids"), "own").select(
        "user_id", "film_id", "position", "runtime_text", "trailer_key", "link", "provider_ids",
        F.coalesce(F.arrays_overlap("own", "provider_ids"), F.lit(False)).alias("subscribed"))


def offer_changes(listed: DataFrame, details: DataFrame, countries: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Providers that a listed film gained or lost in its user's country between its last two documents.

    Films with a single document have no rows. At most two documents of a film leave a task.
    """
    latest = Window.partitionBy("film_id").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    pair = (details.select("film_id", "fetched_at", "fetch_id", "watch_providers")
            .withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= 2)
            .groupBy("film_id").agg(F.max_by("watch_providers", -F.col("_n")).alias("_new"),
                                    F.max_by("watch_providers", "_n").alias("_old"), F.count(F.lit(1)).alias("_docs"))
            .where(F.col("_docs") == 2))
    none = F.array().cast("array<int>")
    new, old = (F.coalesce(_flatrate_ids(F.try_element_at(c, "country")), none) for c in ["_new", "_old"])
    found = (listed.select("user_id", "film_id").join(countries.select("user_id", "country"), "user_id", "left")
             .join(pair, "film_id").select("user_id", "film_id", new.alias("_now"), old.alias("_then")))

    def marked(ids: Column, change: str) -> Column:
        return F.transform(ids, lambda i: F.struct(i.alias("provider_id"), F.lit(change).alias("change")))

    changes = F.concat(marked(F.array_except("_now", "_then"), "added"), marked(F.array_except("_then", "_now"), "removed"))
    own = subscriptions.select("user_id", "provider_id").distinct().withColumn("subscribed", F.lit(True))
    return found.select("user_id", "film_id", F.inline(changes)).join(own, ["user_id", "provider_id"], "left").select(
        "user_id", "film_id", "provider_id", "change", F.coalesce("subscribed", F.lit(False)).alias("subscribed"))
