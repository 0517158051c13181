"""Detail-document jobs: load the latest documents, normalize them, derive display fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import details as DT
from ..operators import state as ST
from ..operators.catalog import latest_rows
from ..operators.retrieval import postered
from ..session import durable
from ..sources.versions import MOST_PARTS, Versions
from .common import catalog
from .state import EFFECTS_CTE


def latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return DT.latest_documents(catalog(spark, base_dir).film_details)


def _newest(details: DataFrame) -> DataFrame:
    """``film_id, fetched_at, fetch_id`` of each film's latest document."""
    last = F.max(F.struct("fetched_at", "fetch_id")).alias("_last")
    return details.groupBy("film_id").agg(last).select("film_id", "_last.fetched_at", "_last.fetch_id")


def film_details_load(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Bring the stored details up to the latest document of every film, and return them.

    The table outlives the run. A later run normalizes only films whose latest document it lacks; their
    new rows replace the older ones. Without such films nothing is written.
    """
    details = catalog(spark, base_dir).film_details
    newest = _newest(details)
    _store_details(spark, base_dir, newest, out_root)
    stored = stored_film_details(spark, base_dir, out_root)
    return stored.join(newest.select("film_id"), "film_id", "left_semi").drop("fetched_at")


def stored_film_details(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame | None:
    """The normalized details that earlier runs stored for this folder, one row per film, or None."""
    tables = Versions(spark, base_dir, out_root)
    version = tables.current("film-details")
    return latest_rows(tables.read(version)) if version else None


def _store_details(spark: SparkSession, base_dir: str, wanted: DataFrame, out_root: str | None) -> None:
    """Store the latest documents of the films in ``wanted`` (``film_id, fetched_at, fetch_id``) that are not stored yet."""
    tables = Versions(spark, base_dir, out_root)
    version, stored = tables.current("film-details"), stored_film_details(spark, base_dir, out_root)
    details = catalog(spark, base_dir).film_details
    if stored is not None:
        due = durable(wanted.join(stored, ["film_id", "fetched_at", "fetch_id"], "left_anti"))
        if due.isEmpty():
            return
        wanted = due
    docs = DT.latest_documents(details.join(wanted.select("film_id"), "film_id", "left_semi"))
    folders = [*(version.folders if version else []), tables.write("film-details", DT.normalize_details(docs, "fetched_at"))]
    if len(folders) > MOST_PARTS:
        folders = [tables.write("film-details", latest_rows([spark.read.parquet(f) for f in folders]))]
    tables.publish("film-details", folders, after=version)


def merge_crew(spark: SparkSession, base_dir: str) -> DataFrame:
    return DT.merge_crew(latest(spark, base_dir))


def backfill_details(spark: SparkSession, base_dir: str, stored_ids: list[int] | None = None,
                     out_root: str | None = None) -> DataFrame:
    """Rated films without stored details; those that have a document are added to the stored details."""
    c = catalog(spark, base_dir)
    ratings = ST.current_ratings(ST.effects(c.user_actions))
    stored = (spark.createDataFrame([(int(i),) for i in stored_ids], "film_id bigint")
              if stored_ids else None)
    status = DT.backfill_candidates(ratings, c.film_details, c.films, stored)
    _store_details(spark, base_dir, _newest(c.film_details).join(status.where("filled"), "film_id", "left_semi"), out_root)
    return status


def best_trailer(spark: SparkSession, base_dir: str) -> DataFrame:
    return DT.best_trailer(latest(spark, base_dir))


def regional_release_date(spark: SparkSession, base_dir: str, country: str = "CH") -> DataFrame:
    return DT.regional_release_date(latest(spark, base_dir), country)


def regional_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return DT.regional_offers(latest(spark, base_dir))


def top_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    return DT.top_providers(latest(spark, base_dir))


def film_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return DT.film_cards(latest(spark, base_dir))


def watchlist_page_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The watchlist page of every user: offers in the user's country, watch link, runtime and trailer."""
    c = catalog(spark, base_dir)
    eff = ST.effects(c.user_actions)
    countries = ST.resolve_locales(ST.active_users(eff), ST.current_preferences(eff), c.locales)
    return DT.watchlist_page(ST.current_watchlist(eff, c.films), latest(spark, base_dir), countries, ST.current_subscriptions(eff))


def watchlist_offer_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films on watchlists that came to or left a provider in the user's country since the previous fetch."""
    c = catalog(spark, base_dir)
    eff = ST.effects(c.user_actions)
    countries = ST.resolve_locales(ST.active_users(eff), ST.current_preferences(eff), c.locales)
    listed = ST.watchlist_state(eff).join(postered(c.films).select("film_id"), "film_id", "left_semi")
    return DT.offer_changes(listed, c.film_details, countries, ST.current_subscriptions(eff))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

LATEST_CTE = """
doc as (select * from (select *, row_number() over (partition by film_id order by fetched_at desc, fetch_id desc) as _rn
                       from film_details) where _rn = 1)
"""

MERGE_CREW_CTE = LATEST_CTE + """,
crew_rows as (select film_id, u.c as c, u.i as i from doc,
              unnest(list_transform(coalesce(credits.crew, []), lambda c, i: {'c': c, 'i': i})) as t(u)),
per_person as (
  select film_id, c.id as person_id, min(i) as seen,
         (list(c.name order by i))[1] as name, coalesce((list(c.popularity order by i))[1], 0.0) as popularity,
         (list(c.profile_path order by i))[1] as profile_path
  from crew_rows group by film_id, c.id),
jobs as (
  select film_id, person_id, string_agg(job, ', ' order by first_i) as jobs from (
    select film_id, c.id as person_id, c.job as job, min(i) as first_i from crew_rows
    where c.job is not null and c.job <> '' group by 1, 2, 3) group by 1, 2),
merged as (
  select p.film_id, p.person_id, p.name, coalesce(j.jobs, '') as jobs, p.popularity, p.profile_path,
         row_number() over (partition by p.film_id order by p.popularity desc, p.seen) as position
  from per_person p left join jobs j on j.film_id = p.film_id and j.person_id is not distinct from p.person_id)
"""

MERGE_CREW_SQL = "with " + MERGE_CREW_CTE + """
select film_id, person_id, position::int as position, name, jobs, popularity, profile_path
from merged where position <= 20
"""

FILM_DETAILS_LOAD_SQL = "with " + MERGE_CREW_CTE + """,
crew_ids as (select film_id, list(person_id order by position) as crew_ids from merged where position <= 20 group by 1)
select d.film_id, d.fetch_id, coalesce(d.title, '') as title, d.runtime, d.release_date,
       list_transform(coalesce(d.genres, []), lambda g: g.id) as genre_ids,
       list_transform(coalesce(d.credits."cast", [])[1:20], lambda c: c.name) as cast_names,
       list_transform(coalesce(d.credits."cast", [])[1:20], lambda c: coalesce(c."order", 99)) as cast_orders,
       coalesce(ci.crew_ids, []) as crew_ids,
       list_transform(coalesce(d.production_countries, []), lambda c: c.iso_3166_1) as country_codes,
       list_transform(coalesce(d.keywords, []), lambda k: k.id) as keyword_ids
from doc d left join crew_ids ci using (film_id)
"""

BEST_TRAILER_SQL = "with " + LATEST_CTE + """,
v as (select film_id, u.v as v, u.i as i from doc,
      unnest(list_transform(coalesce(videos, []), lambda v, i: {'v': v, 'i': i})) as t(u)
      where u.v.site = 'YouTube' and u.v.type = 'Trailer'),
r as (select film_id, v, row_number() over (partition by film_id order by
        case when v.official then 1 else 0 end desc, v.published_at desc nulls last, i) as rn from v)
select film_id, v.key as key, v.official as official, v.published_at as published_at from r where rn = 1
"""

REGIONAL_OFFERS_SQL = "with " + LATEST_CTE + """,
c as (select film_id, unnest(map_keys(watch_providers)) as country, unnest(map_values(watch_providers)) as wp from doc),
p as (select film_id, country, wp.link as link, u.p as p, u.i as i from c,
      unnest(list_transform(coalesce(wp.flatrate, []), lambda p, i: {'p': p, 'i': i})) as t(u))
select film_id, country, p.provider_id as provider_id, (list(p.provider_name order by i))[1] as provider_name, any_value(link) as link
from p group by film_id, country, p.provider_id
"""

TOP_PROVIDERS_SQL = "with " + LATEST_CTE + """,
c as (select unnest(map_keys(watch_providers)) as country, unnest(map_values(watch_providers)) as wp from doc),
p as (select country, unnest(coalesce(wp.flatrate, [])) as p from c),
pr as (select country, p.provider_id as provider_id, coalesce(min(p.display_priority), 999)::int as priority
       from p group by 1, 2)
select country, provider_id, priority, rank::int as rank from (
  select *, row_number() over (partition by country order by priority, provider_id) as rank from pr)
where rank <= 30
"""

FILM_CARDS_SQL = "with " + LATEST_CTE + """
select film_id,
  case when runtime is null or runtime <= 0 then null
       when runtime // 60 > 0 then (runtime // 60)::varchar || 'h ' || (runtime % 60)::varchar || 'min'
       else (runtime % 60)::varchar || ' min' end as runtime_text,
  list_transform(list_filter(coalesce(credits.crew, []), lambda c: c.job = 'Director'), lambda c: c.name) as directors,
  list_transform(coalesce(credits."cast", [])[1:5], lambda c: c.name) as "cast",
  list_transform(coalesce(reviews, [])[1:3], lambda r: coalesce(r.author, 'Anonymous')) as review_authors,
  (case when vote_average is null then null when vote_average * 10 <= 20 then 1 when vote_average * 10 <= 40 then 2
        when vote_average * 10 <= 60 then 3 when vote_average * 10 <= 80 then 4 else 5 end)::int as band
from doc
"""

REGIONAL_RELEASE_DATE_SQL = "with " + LATEST_CTE + """,
e as (select film_id, release_date as g,
             coalesce(list_filter(coalesce(release_dates, []), lambda x: x.iso_3166_1 = 'CH')[1].release_dates, [])
               as rels
      from doc),
p as (select film_id, g,
        list_filter(rels, lambda x: x.type = 3 and x.release_date <> ''
                                    and try_cast(x.release_date as timestamptz) is not null)[1].release_date as t3,
        list_filter(rels, lambda x: x.type = 4 and x.release_date <> ''
                                    and try_cast(x.release_date as timestamptz) is not null)[1].release_date as t4,
        case when rels[1].release_date <> '' and try_cast(rels[1].release_date as timestamptz) is not null
             then rels[1].release_date end as t0
      from e)
select film_id,
       coalesce(strftime(try_cast(substr(coalesce(t3, t4, t0), 1, 10) as date), '%B %-d, %Y'),
                case when g is null or g = '' then null
                     when try_strptime(g, '%Y-%m-%d') is not null then strftime(strptime(g, '%Y-%m-%d'), '%B %-d, %Y')
                     else g end) as display_date
from p
"""

BACKFILL_DETAILS_SQL = "with " + EFFECTS_CTE + """,
rated as (select distinct film_id from eff where effect = 'set_rating')
select film_id, film_id in (select film_id from film_details) as filled,
       film_id in (select film_id from films) as in_catalog
from rated
"""
