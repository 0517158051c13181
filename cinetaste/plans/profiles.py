"""Profile jobs: interaction weights, taste vectors, fingerprints, tiers and refresh."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiles as PR
from ..operators import state as ST
from ..session import durable
from ..sources.versions import Version, Versions
from .common import Catalog, catalog
from .state import EFFECTS_CTE
from .store import exact_features, exact_widths, film_features


@dataclass
class UserState:
    effects: DataFrame
    ratings: DataFrame
    moods: DataFrame
    dismissed: DataFrame
    watch_state: DataFrame

    @property
    def active_users(self) -> DataFrame:
        return ST.active_users(self.effects)


def user_state(eff: DataFrame) -> UserState:
    """State tables from the effects of actions."""
    return UserState(eff, ST.current_ratings(eff), ST.current_mood_reactions(eff),
                     ST.current_dismissed(eff), ST.watchlist_state(eff))


def state_of(c: Catalog, materialize: bool = False) -> UserState:
    """The folded action log; ``materialize`` checkpoints the effects once for plans that read
    them in many branches (profiles, pools and seen films), instead of re-folding per branch."""
    eff = ST.effects(c.user_actions)
    return user_state(durable(eff) if materialize else eff)


def interaction_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    s = state_of(c)
    return PR.interaction_weights(s.ratings, s.watch_state, c.films)


def taste_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    s = state_of(c)
    weights = PR.interaction_weights(s.ratings, s.watch_state, c.films)
    fams = [("genre_vec", "genre_taste"), ("decade_vec", "decade_taste"), ("lang_vec", "language_taste")]
    return PR.taste_vectors(PR.rating_users(s.ratings), weights, exact_features(c), fams, exact_widths(c))


def scalar_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    s = state_of(c)
    return PR.scalar_preferences(PR.rating_users(s.ratings), s.ratings, exact_features(c))


def contra_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    s = state_of(c)
    feats, widths = film_features(spark, base_dir)
    return PR.contra_vector(PR.rating_users(s.ratings), s.ratings, s.dismissed, feats, widths["keyword_vec"])


def implicit_mood(spark: SparkSession, base_dir: str) -> DataFrame:
    s = state_of(catalog(spark, base_dir))
    return PR.implicit_mood(PR.rating_users(s.ratings), s.moods)


def profiles_of(spark: SparkSession, base_dir: str, s: UserState, users: DataFrame | None = None) -> DataFrame:
    c = catalog(spark, base_dir)
    feats, widths = film_features(spark, base_dir)
    return PR.user_profiles(s.ratings, s.moods, s.dismissed, s.watch_state, c.films, feats, widths, users)


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles_of(spark, base_dir, state_of(catalog(spark, base_dir), materialize=True))


def profile_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    s = state_of(catalog(spark, base_dir))
    return PR.profile_fingerprint(s.ratings, s.moods, s.dismissed)


def tier_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    s = state_of(catalog(spark, base_dir))
    return PR.tier_weights(s.active_users, s.ratings)


def changed_profiles(stored: DataFrame, state: UserState, force: bool = False) -> DataFrame:
    """``user_id, fingerprint, refreshed`` for every user with a current rating.

    ``stored`` has ``user_id, fingerprint`` of the existing profiles.  A user is refreshed when
    forced, when they have no stored profile, or when their fingerprint changed.
    """
    now = PR.profile_fingerprint(state.ratings, state.moods, state.dismissed).join(
        PR.rating_users(state.ratings), "user_id", "left_semi")
    old = stored.select("user_id", F.col("fingerprint").alias("_old"))
    return now.join(old, "user_id", "left").select(
        "user_id", "fingerprint",
        (F.lit(bool(force)) | F.col("_old").isNull() | (F.col("_old") != F.col("fingerprint"))).alias("refreshed"))


def refresh_profiles(spark: SparkSession, base_dir: str, state: UserState, force: bool = False,
                     root: str | None = None) -> Version:
    """Bring the stored profile table of a catalog up to ``state``; returns its current version.

    The table outlives the run.  Only changed users are computed, the others keep their stored
    rows, and users without ratings leave the table.  Without any change nothing is written.
    Profiles lie in the space of the film features, so new features refresh every user.
    """
    tables = Versions(spark, base_dir, root)
    film_features(spark, base_dir)
    space = Versions(spark, base_dir).current("serving-features").folders
    found = tables.current("profiles")
    if found is None:
        prints = PR.profile_fingerprint(state.ratings, state.moods, state.dismissed)
        table = profiles_of(spark, base_dir, state).join(prints, "user_id")
    else:
        stored = tables.read(found)[0]
        flags = durable(changed_profiles(stored, state, force or found.facts["features"] != space))
        changed = flags.where("refreshed")
        gone = stored.join(flags, "user_id", "left_anti")
        if changed.isEmpty() and gone.isEmpty():
            return found
        fresh = profiles_of(spark, base_dir, state, users=changed.select("user_id")).join(
            changed.select("user_id", "fingerprint"), "user_id")
        kept = stored.join(flags.where(~F.col("refreshed")), "user_id", "left_semi")
        table = fresh.unionByName(kept)
    return tables.publish("profiles", [tables.write("profiles", table)], {"features": space}, after=found)


def profile_refresh(spark: SparkSession, base_dir: str, cutoff: str = "2026-01-01 00:00:00",
                    force: bool = False, out_root: str | None = None) -> DataFrame:
    """Refresh the stored profiles against the full log; report what changed since ``cutoff``.

    The first run stores the profiles as of the cutoff and refreshes those; later runs start from
    the table that the last one left.  Returns one row per user with a current rating: the current
    fingerprint, and whether the profile as of the cutoff is out of date.
    """
    actions = catalog(spark, base_dir).user_actions
    # The cutoff is a UTC wall time, whatever the session's time zone.
    instant = datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc)
    before = user_state(durable(ST.effects(actions.where(F.col("ts") < F.lit(instant)))))
    now = user_state(durable(ST.effects(actions)))
    if Versions(spark, base_dir, out_root).current("profiles") is None:
        refresh_profiles(spark, base_dir, before, root=out_root)
    refresh_profiles(spark, base_dir, now, force, out_root)
    prints = PR.profile_fingerprint(before.ratings, before.moods, before.dismissed)
    return changed_profiles(prints.join(PR.rating_users(before.ratings), "user_id", "left_semi"), now, force)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

STATE_CTE = EFFECTS_CTE + """,
ratings as (select user_id, film_id, rating from (
  select *, row_number() over (partition by user_id, film_id order by ts desc, event_id desc) as rn
  from eff where effect = 'set_rating') where rn = 1),
moods as (select distinct user_id, film_id, mood from (
  select user_id, film_id, unnest(coalesce(moods, [])) as mood from (
    select *, row_number() over (partition by user_id, film_id order by ts desc, event_id desc) as rn
    from eff where effect = 'set_moods') where rn = 1) where mood is not null),
dismissed as (select user_id, film_id, min(ts) as dismissed_at from eff where effect = 'dismiss' group by 1, 2),
watch as (select user_id, film_id, ts as added_at from (
  select *, row_number() over (partition by user_id, film_id order by ts desc, event_id desc) as rn
  from eff where effect in ('watch_add', 'watch_remove')) where rn = 1 and effect = 'watch_add'),
iw as (
  select user_id, film_id, (rating - 50) / 50.0 as weight, 'rating' as source from ratings
  where film_id in (select film_id from films)
  union all
  select w.user_id, w.film_id, 0.3, 'watchlist' from watch w
  where w.film_id in (select film_id from films)
    and not exists (select 1 from ratings r where r.user_id = w.user_id and r.film_id = w.film_id))
"""

INTERACTION_WEIGHTS_SQL = "with " + STATE_CTE + " select user_id, film_id, weight::double as weight, source from iw"

SCALAR_PREFERENCES_SQL = "with " + STATE_CTE + """,
rt as (select film_id, case when runtime > 0 then least(runtime / 360.0, 1.0) else 0.0 end as rs from films),
pp as (select film_id, case when popularity > 0 then ln(1 + popularity) else 0.0 end as p from films),
pm as (select min(p) lo, max(p) hi from pp),
pn as (select film_id, case when hi - lo <= 1e-9 then 0.0 else (p - lo) / (hi - lo) end as ps from pp, pm),
liked as (select r.user_id, (r.rating - 50) / 50.0 as w, rt.rs, pn.ps from ratings r
          join rt using (film_id) join pn using (film_id) where r.rating > 50),
agg as (select user_id, sum(w * rs) / sum(w) as runtime_pref, sum(w * ps) / sum(w) as popularity_pref
        from liked group by 1)
select u.user_id, coalesce(a.runtime_pref, 0.0)::double as runtime_pref,
       coalesce(a.popularity_pref, 0.0)::double as popularity_pref
from (select distinct user_id from ratings) u left join agg a using (user_id)
"""

IMPLICIT_MOOD_SQL = "with " + STATE_CTE + """,
c as (select user_id, """ + ", ".join(
    f"count(*) filter (where mood = '{m}') as c{i}" for i, m in enumerate(
        ["Happy", "Interested", "Surprised", "Sad", "Disgusted", "Afraid", "Angry"])) + """, count(*) as n
      from moods where mood in ('Happy','Interested','Surprised','Sad','Disgusted','Afraid','Angry') group by 1)
select u.user_id, case when c.n > 0 then [""" + ", ".join(f"c.c{i} / c.n" for i in range(7)) + """]::double[]
       else [0,0,0,0,0,0,0]::double[] end as mood_share
from (select distinct user_id from ratings) u left join c using (user_id)
"""

PROFILE_FINGERPRINT_SQL = "with " + STATE_CTE + """,
r as (select user_id, string_agg(film_id::varchar || ':' || rating::varchar, '' order by film_id) as s
      from ratings group by 1),
mf as (select user_id, film_id, string_agg(mood, ',' order by mood collate "binary") as ms
       from moods group by 1, 2),
m as (select user_id, string_agg(film_id::varchar || ':' || ms, '' order by film_id) as s from mf group by 1),
d as (select user_id, string_agg('d:' || film_id::varchar, '' order by film_id) as s from dismissed group by 1),
u as (select user_id from ratings union select user_id from moods union select user_id from dismissed)
select u.user_id, md5(coalesce(r.s, '') || coalesce(m.s, '') || coalesce(d.s, '')) as fingerprint
from u left join r using (user_id) left join m using (user_id) left join d using (user_id)
"""

TIER_WEIGHTS_SQL = "with " + STATE_CTE + """,
u as (select distinct user_id from eff where effect <> 'reject'),
c as (select u.user_id, (select count(*) from ratings r where r.user_id = u.user_id)::bigint as rating_count from u)
select user_id, rating_count,
  case when rating_count >= 50 then 'full' when rating_count >= 10 then 'mid'
       when rating_count >= 1 then 'few' else 'cold' end as tier,
  (case when rating_count >= 50 then [.12,.18,.15,.07,.07,.03,.03,.03,.08,.10,.14]
        when rating_count >= 10 then [.10,.18,.12,.07,.06,.04,.02,.02,.07,.22,.10]
        when rating_count >= 1 then [.06,.20,.06,.04,.03,.02,.01,.01,.04,.50,.03]
        else [0,.35,0,0,0,0,0,0,0,.65,0] end)::double[] as weights
from c
"""

TASTE_VECTORS_SQL = "with " + STATE_CTE + """,
g as (select genre_id, row_number() over (order by genre_id) - 1 as slot from genres),
ng as (select count(*) as n from genres),
fgs as (select fg.film_id, list(g.slot) as slots from film_genres fg join g using (genre_id) group by 1),
gv as (select f.film_id, list_transform(range(ng.n), lambda i: case when list_contains(coalesce(fgs.slots, []), i)
         then 1.0 else 0.0 end) as v from films f cross join ng left join fgs using (film_id)),
yr as (select film_id, case when regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}')
                       then substr(release_date, 1, 4)::int end as y from films),
dv as (select film_id, list_transform(range(15), lambda i: case when i = (case when y is null then 14 when y < 1900 then 13
         when y >= 2030 then 14 else (y - 1900) // 10 end) then 1.0 else 0.0 end) as v from yr),
lc as (select original_language, count(*) as n from films where original_language is not null group by 1),
lt as (select original_language, row_number() over (order by n desc, original_language) - 1 as slot from lc qualify slot < 19),
lv as (select f.film_id, list_transform(range(20), lambda i: case when i = coalesce(lt.slot, 19) then 1.0 else 0.0 end) as v
       from films f left join lt using (original_language)),
den as (select user_id, sum(abs(weight)) as d from iw group by 1),
fam as (
  select 'g' as fam, iw.user_id, i, sum(iw.weight * gv.v[i + 1]) as s from iw join gv using (film_id),
         range((select n from ng)) t(i) group by all
  union all
  select 'd', iw.user_id, i, sum(iw.weight * dv.v[i + 1]) from iw join dv using (film_id), range(15) t(i) group by all
  union all
  select 'l', iw.user_id, i, sum(iw.weight * lv.v[i + 1]) from iw join lv using (film_id), range(20) t(i) group by all),
vecs as (select fam, user_id, list(s order by i) as v from fam group by 1, 2),
users as (select distinct user_id from ratings)
select u.user_id,
  case when coalesce(den.d, 0) >= 1e-9 then list_transform(gq.v, lambda x: x / den.d)
       else list_transform(range((select n from ng)), lambda i: 0.0) end::double[] as genre_taste,
  case when coalesce(den.d, 0) >= 1e-9 then list_transform(dq.v, lambda x: x / den.d)
       else list_transform(range(15), lambda i: 0.0) end::double[] as decade_taste,
  case when coalesce(den.d, 0) >= 1e-9 then list_transform(lq.v, lambda x: x / den.d)
       else list_transform(range(20), lambda i: 0.0) end::double[] as language_taste
from users u left join den using (user_id)
left join (select * from vecs where fam = 'g') gq using (user_id)
left join (select * from vecs where fam = 'd') dq using (user_id)
left join (select * from vecs where fam = 'l') lq using (user_id)
"""


def _fingerprints_as_of(where: str) -> str:
    """Fingerprint per user and whether the user has a current rating, over events matching ``where``."""
    body = PROFILE_FINGERPRINT_SQL[len("with "):].replace(
        "from user_actions)", f"from user_actions where {where})")
    return ("(with " + body.replace("select u.user_id, md5(", "select u.user_id, u.user_id in (select user_id from ratings)"
                                    " as rated, md5(") + ")")


PROFILE_REFRESH_SQL = f"""
with before as {_fingerprints_as_of("ts < timestamp '2026-01-01 00:00:00'")},
now as {_fingerprints_as_of("true")}
select n.user_id, n.fingerprint,
       (b.user_id is null or not b.rated or b.fingerprint <> n.fingerprint) as refreshed
from now n left join before b using (user_id)
where n.rated
"""
