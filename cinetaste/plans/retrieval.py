"""Retrieval jobs: filters, discovery sort, candidate pools, fallbacks and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import details as DT
from ..operators import retrieval as RT
from ..operators import state as ST
from ..sources.versions import Versions
from .common import catalog
from .details import LATEST_CTE
from .profiles import STATE_CTE, state_of
from .state import CURRENT_RATINGS_SQL


def filter_genres_all(spark: SparkSession, base_dir: str, genre_names=("Noir", "Suspense")) -> DataFrame:
    c = catalog(spark, base_dir)
    return RT.filter_genres_all(c.films, c.film_genres, c.genres, list(genre_names))


def filter_ranges(spark: SparkSession, base_dir: str, **bounds) -> DataFrame:
    return RT.filter_ranges(catalog(spark, base_dir).films, **bounds)


def filter_keywords_any(spark: SparkSession, base_dir: str, keyword_ids: list[int] | None = None) -> DataFrame:
    c = catalog(spark, base_dir)
    ids = keyword_ids if keyword_ids is not None else RT.top_keywords(c.film_keywords, 3)
    return RT.filter_keywords_any(c.films, c.film_keywords, ids)


def filter_language(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    prefs = ST.current_preferences(ST.effects(c.user_actions))
    return RT.filter_language(prefs, c.locales, c.films)


def filter_certification(spark: SparkSession, base_dir: str, certification: str = "12",
                         country: str = "DE") -> DataFrame:
    docs = DT.latest_documents(catalog(spark, base_dir).film_details)
    return RT.filter_certification(docs, certification, country)


def filter_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    eff = ST.effects(c.user_actions)
    subs = ST.current_subscriptions(eff)
    countries = ST.resolve_locales(ST.active_users(eff), ST.current_preferences(eff), c.locales)
    offers = DT.regional_offers(DT.latest_documents(c.film_details))
    return RT.filter_providers(subs, countries, offers)


def sort_candidates(spark: SparkSession, base_dir: str, sort: str = "popularity") -> DataFrame:
    return RT.sort_candidates(catalog(spark, base_dir).films, sort)


def candidate_pool(spark: SparkSession, base_dir: str, pages: int = 1) -> DataFrame:
    c = catalog(spark, base_dir)
    s = state_of(c)
    seen = RT.seen_films(s.ratings, s.dismissed, s.watch_state)
    return RT.candidate_pool(s.active_users, c.films, seen, pages).select("user_id", "film_id", "position")


def fallback_candidates(spark: SparkSession, base_dir: str, pages: int = 1) -> DataFrame:
    c = catalog(spark, base_dir)
    s = state_of(c)
    seen = RT.seen_films(s.ratings, s.dismissed, s.watch_state)
    pool = RT.candidate_pool(s.active_users, c.films, seen, pages)
    empty = s.active_users.join(pool.select("user_id"), "user_id", "left_anti")
    return RT.fallback_candidates(empty, c.films, seen)


def cold_start_films(spark: SparkSession, base_dir: str, pages: int = 1, out_root: str | None = None) -> DataFrame:
    """Popular films in popularity order for users who have rated nothing, minus those they dismissed or list.

    The list for visitors without any event, who have no films to leave out, is stored as ``popular-films``.
    """
    c = catalog(spark, base_dir)
    s = state_of(c)
    scanned = RT.scan_list(c.films)
    visitor = spark.range(1).select(F.col("id").alias("user_id"))
    seen = RT.seen_films(s.ratings, s.dismissed, s.watch_state)
    popular = RT.candidate_pool(visitor, c.films, seen.limit(0), pages, scanned).select("film_id", "position")
    tables = Versions(spark, base_dir, out_root)
    tables.publish("popular-films", [tables.write("popular-films", popular)], after=tables.current("popular-films"))
    unrated = s.active_users.join(s.ratings.select("user_id"), "user_id", "left_anti")
    return RT.candidate_pool(unrated, c.films, seen, pages, scanned).select("user_id", "film_id", "position")


def search_titles(spark: SparkSession, base_dir: str, query: str = "ka", page: int = 1) -> DataFrame:
    return RT.search_titles(catalog(spark, base_dir).films, query, page)


def suggest_keywords(spark: SparkSession, base_dir: str, query: str = "lo",
                     chosen: list[int] | None = None) -> DataFrame:
    return RT.suggest_keywords(catalog(spark, base_dir).keywords, query, chosen)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

FILTER_GENRES_ALL_SQL = """
with ids as (select distinct genre_id from genres where name in ('Noir', 'Suspense')),
n as (select count(*) as n from ids)
select film_id from films f where (select n from n) = 0 or (
  select count(distinct fg.genre_id) from film_genres fg join ids using (genre_id) where fg.film_id = f.film_id
) = (select n from n)
"""

FILTER_RANGES_SQL = """
select film_id from films where coalesce(vote_count >= 50, false)
"""

FILTER_KEYWORDS_ANY_SQL = """
with top as (select keyword_id from film_keywords group by 1 order by count(*) desc, keyword_id limit 3)
select film_id from films f where exists (
  select 1 from film_keywords fk join top using (keyword_id) where fk.film_id = f.film_id)
"""

FILTER_LANGUAGE_SQL = "with " + STATE_CTE + """,
w as (
  select user_id, ts, event_id, 'country' as k, 'Switzerland' as val, false as del from eff where effect = 'reset_settings'
  union all
  select user_id, ts, event_id, 'language', null, true from eff where effect = 'reset_settings'
  union all
  select user_id, ts, event_id, pref_key, pref_value, effect = 'delete_preference'
  from eff where effect in ('set_preference', 'delete_preference')),
last as (select * from (select *, row_number() over (partition by user_id, k order by ts desc, event_id desc) as rn
                        from w) where rn = 1),
prefs as (select user_id, max(case when k = 'language' and not del then val end) as language from last group by 1),
codes as (select p.user_id, case when p.language <> 'Any' then l.code end as code from prefs p
          left join (select english_name, min(code) as code from locales where kind = 'language' group by 1) l
          on l.english_name = p.language)
select user_id, code, (case when code is null then (select count(*) from films)
                            else (select count(*) from films f where f.original_language = codes.code) end)::bigint
  as matching_films
from codes
"""

FILTER_CERTIFICATION_SQL = "with " + LATEST_CTE + """
select film_id from doc where len(list_filter(coalesce(release_dates, []), lambda e: e.iso_3166_1 = 'DE'
  and len(list_filter(coalesce(e.release_dates, []), lambda r: r.certification = '12')) > 0)) > 0
"""

SORT_CANDIDATES_SQL = """
select film_id, (row_number() over (order by popularity desc nulls last, film_id))::bigint as rank from films
"""

CANDIDATE_POOL_SQL = "with " + STATE_CTE + """,
scan as (select film_id, row_number() over (order by popularity desc nulls last, film_id) as place
         from films where vote_count >= 50 order by place limit 200),
users as (select distinct user_id from eff where effect <> 'reject'),
seen as (select user_id, film_id from ratings union select user_id, film_id from dismissed
         union select user_id, film_id from watch),
cand as (select u.user_id, s.film_id, s.place from users u cross join scan s
         join films f on f.film_id = s.film_id and f.poster_path is not null and f.poster_path <> ''
         where not exists (select 1 from seen x where x.user_id = u.user_id and x.film_id = s.film_id))
select user_id, film_id, position::int as position from (
  select *, row_number() over (partition by user_id order by place) as position from cand) where position <= 20
"""

COLD_START_FILMS_SQL = f"""
select * from ({CANDIDATE_POOL_SQL}) where user_id not in (select user_id from ({CURRENT_RATINGS_SQL}))
"""

FALLBACK_CANDIDATES_SQL = "with " + STATE_CTE + """,
scan as (select film_id, row_number() over (order by popularity desc nulls last, film_id) as place
         from films where vote_count >= 50 order by place limit 200),
top20 as (select * from scan where place <= 20),
users as (select distinct user_id from eff where effect <> 'reject'),
seen as (select user_id, film_id from ratings union select user_id, film_id from dismissed
         union select user_id, film_id from watch),
ok as (select film_id from films where poster_path is not null and poster_path <> ''),
pool as (select distinct u.user_id from users u cross join scan s join ok using (film_id)
         where not exists (select 1 from seen x where x.user_id = u.user_id and x.film_id = s.film_id)),
empty as (select user_id from users where user_id not in (select user_id from pool))
select e.user_id, t.film_id, t.place::int as position from empty e cross join top20 t join ok using (film_id)
where not exists (select 1 from seen x where x.user_id = e.user_id and x.film_id = t.film_id)
"""

SEARCH_TITLES_SQL = """
with m as (select film_id, popularity, case when lower(title) = 'ka' then 0 when starts_with(lower(title), 'ka') then 1
                                            else 2 end as c
           from films where poster_path is not null and poster_path <> '' and title is not null and title <> ''
             and contains(lower(title), 'ka')),
r as (select film_id, row_number() over (order by c, popularity desc nulls last, film_id) as rank from m)
select film_id, rank::bigint as rank from r where rank <= 20
"""

SUGGEST_KEYWORDS_SQL = """
with m as (select keyword_id, name, case when lower(name) = 'lo' then 0 when starts_with(lower(name), 'lo') then 1
                                         else 2 end as c
           from keywords where contains(lower(name), 'lo')),
r as (select keyword_id, name, row_number() over (order by c, name collate "binary", keyword_id) as rank from m)
select keyword_id, name, rank::int as rank from r where rank <= 20
"""
