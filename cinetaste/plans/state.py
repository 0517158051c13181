"""User-state jobs: fold the action log into current ratings, moods, lists and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import state as ST
from ..operators.subscription_history import subscription_history
from .common import catalog, output_dir, write_parquet


def effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """All (event, effect) rows with payload."""
    return ST.effects(catalog(spark, base_dir).user_actions)


def action_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.action_effects(catalog(spark, base_dir).user_actions)


def current_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.current_ratings(effects(spark, base_dir))


def current_mood_reactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.current_mood_reactions(effects(spark, base_dir))


def current_dismissed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.current_dismissed(effects(spark, base_dir))


def current_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.current_watchlist(effects(spark, base_dir), catalog(spark, base_dir).films)


def current_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.current_subscriptions(effects(spark, base_dir))


def filter_providers_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's subscriptions and their country after every event that changes them."""
    return subscription_history(effects(spark, base_dir))


def settings_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The countries and languages to choose from in the settings, in order."""
    return ST.settings_choices(catalog(spark, base_dir).locales)


def current_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.current_preferences(effects(spark, base_dir))


def resolve_locales(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Each user's country; also writes the sorted country and language names for settings lists."""
    c = catalog(spark, base_dir)
    write_parquet(ST.locale_names(c.locales), f"{output_dir(spark, 'settings-lists', out_root)}/locale_names")
    eff = effects(spark, base_dir)
    return ST.resolve_locales(ST.active_users(eff), ST.current_preferences(eff), c.locales)


def user_state_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch fold of the whole log: per active user, state row counts and current settings.

    The streamed state of ``streaming.user_state`` must always end equal to this.
    """
    from ..streaming.user_state import state_summary

    eff = effects(spark, base_dir)
    return state_summary(ST.active_users(eff), ST.fold_state(eff), catalog(spark, base_dir).films)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

SETTINGS_LISTS_SQL = """
with names as (
  select distinct kind, english_name as name, 1 as later from locales
  where kind in ('country', 'language') and english_name <> '' and (kind, english_name) <> ('language', 'Any')
  union all select 'language', 'Any', 0)
select kind, (row_number() over (partition by kind order by later, name collate "binary"))::int as position, name
from names
"""

EFFECTS_CTE = """
ev as (select * from (select *, row_number() over (partition by event_id order by ingested_at) as _k
                      from user_actions) where _k = 1),
tagged as (
  select *,
    case
      when action is null or action not in ('rate','mark_watched','dismiss','watch_add','watch_remove',
        'set_subscriptions','toggle_provider','set_preference','delete_preference','reset_settings') then true
      when action in ('rate','mark_watched') and (rating is null or rating < 0 or rating > 100) then true
      when action in ('rate','mark_watched','dismiss','watch_add','watch_remove') and film_id is null then true
      else false end as rejected
  from ev),
eff as (
  select t.*, unnest(case
      when rejected then ['reject']
      when action = 'rate' then ['set_rating', 'set_moods']
      when action = 'mark_watched' then ['set_rating', 'set_moods', 'watch_remove']
      when action = 'watch_add' then ['watch_add']
      when action = 'watch_remove' then ['watch_remove', 'dismiss']
      when action = 'dismiss' then ['dismiss']
      when action = 'set_subscriptions' then ['replace_subscriptions']
      when action = 'toggle_provider' then ['toggle_provider']
      when action = 'set_preference' and pref_key = 'language' and pref_value = 'Any' then ['delete_preference']
      when action = 'set_preference' then ['set_preference']
      when action = 'delete_preference' then ['delete_preference']
      when action = 'reset_settings' then ['reset_settings'] end) as effect
  from tagged t)
"""

ACTION_EFFECTS_SQL = "with " + EFFECTS_CTE + " select event_id, user_id, ts, effect from eff"

CURRENT_RATINGS_SQL = "with " + EFFECTS_CTE + """
select user_id, film_id, rating::int as rating, ts as rated_at from (
  select *, row_number() over (partition by user_id, film_id order by ts desc, event_id desc) as rn
  from eff where effect = 'set_rating') where rn = 1
"""

CURRENT_MOOD_REACTIONS_SQL = "with " + EFFECTS_CTE + """,
last as (select user_id, film_id, coalesce(moods, []) as moods from (
  select *, row_number() over (partition by user_id, film_id order by ts desc, event_id desc) as rn
  from eff where effect = 'set_moods') where rn = 1)
select distinct user_id, film_id, mood from (select user_id, film_id, unnest(moods) as mood from last)
where mood is not null
"""

CURRENT_DISMISSED_SQL = "with " + EFFECTS_CTE + """
select user_id, film_id, min(ts) as dismissed_at from eff where effect = 'dismiss' group by 1, 2
"""

CURRENT_WATCHLIST_SQL = "with " + EFFECTS_CTE + """,
last as (select * from (
  select user_id, film_id, effect, ts,
         row_number() over (partition by user_id, film_id order by ts desc, event_id desc) as rn
  from eff where effect in ('watch_add', 'watch_remove')) where rn = 1 and effect = 'watch_add'),
listed as (select l.user_id, l.film_id, l.ts as added_at from last l
           join films f on f.film_id = l.film_id and f.poster_path is not null and f.poster_path <> '')
select user_id, film_id, added_at,
       (row_number() over (partition by user_id order by added_at desc, film_id))::int as position
from listed
"""

CURRENT_PREFERENCES_SQL = "with " + EFFECTS_CTE + """,
w as (
  select user_id, ts, event_id, 'country' as k, 'Switzerland' as val, false as del from eff where effect = 'reset_settings'
  union all
  select user_id, ts, event_id, 'language', null, true from eff where effect = 'reset_settings'
  union all
  select user_id, ts, event_id, pref_key, pref_value, effect = 'delete_preference'
  from eff where effect in ('set_preference', 'delete_preference')),
last as (select * from (select *, row_number() over (partition by user_id, k order by ts desc, event_id desc) as rn
                        from w) where rn = 1)
select user_id,
       coalesce(max(case when k = 'country' and not del then val end), 'Switzerland') as country,
       max(case when k = 'language' and not del then val end) as language
from last group by user_id
"""

RESOLVE_LOCALES_SQL = "with " + EFFECTS_CTE + """,
users as (select distinct user_id from eff where effect <> 'reject'),
w as (
  select user_id, ts, event_id, 'country' as k, 'Switzerland' as val, false as del from eff where effect = 'reset_settings'
  union all
  select user_id, ts, event_id, pref_key, pref_value, effect = 'delete_preference'
  from eff where effect in ('set_preference', 'delete_preference')),
last as (select * from (select *, row_number() over (partition by user_id, k order by ts desc, event_id desc) as rn
                        from w) where rn = 1),
pref as (select user_id, max(case when k = 'country' and not del then val end) as country from last group by 1),
named as (select u.user_id, coalesce(p.country, 'Switzerland') as country_name from users u left join pref p using (user_id))
select n.user_id, n.country_name, coalesce(l.code, 'CH') as country
from named n left join (select english_name, min(code) as code from locales where kind = 'country' group by 1) l
  on l.english_name = n.country_name
"""
