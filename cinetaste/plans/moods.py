"""Mood jobs: per-film mood signals, their mix, and catalog-wide mood diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import diagnostics as DG
from ..operators import moods as MO
from ..operators import state as ST
from ..session import durable
from .common import catalog


def genre_mood_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    return MO.genre_mood_signal(c.films, c.film_genres, c.genres)


def keyword_label_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return MO.keyword_label_weights(catalog(spark, base_dir).keyword_labels)


def keyword_mood_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    return MO.keyword_mood_signal(c.films, c.film_keywords, c.keywords,
                                  MO.keyword_label_weights(c.keyword_labels))


def film_mood_scores_of(c) -> DataFrame:
    genre = MO.genre_mood_signal(c.films, c.film_genres, c.genres)
    keyword = MO.keyword_mood_signal(c.films, c.film_keywords, c.keywords,
                                     MO.keyword_label_weights(c.keyword_labels))
    return MO.film_mood_scores(genre, keyword)


def film_mood_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return film_mood_scores_of(catalog(spark, base_dir))


def overview_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return MO.overview_texts(catalog(spark, base_dir).films)


def review_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    return MO.review_texts(c.films, c.film_reviews)


def emotion_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """What words say about moods, learned from the overviews and reviews of films that users tagged."""
    c = catalog(spark, base_dir)
    texts = MO.overview_texts(c.films).unionByName(MO.review_texts(c.films, c.film_reviews))
    tags = ST.current_mood_reactions(ST.effects(c.user_actions))
    return durable(MO.learned_words(texts, tags, MO.cue_words(spark)))


def text_emotion_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    return MO.text_emotion_signal(c.films, c.film_reviews, emotion_words(spark, base_dir))


def mood_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return DG.mood_coverage(film_mood_scores(spark, base_dir))


def dominant_mood(spark: SparkSession, base_dir: str) -> DataFrame:
    return DG.dominant_mood(film_mood_scores(spark, base_dir))


def mood_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return DG.mood_box_stats(film_mood_scores(spark, base_dir))


def mood_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return DG.mood_correlation(film_mood_scores(spark, base_dir))


def mood_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted moods of films against the moods that users tagged them with."""
    c = catalog(spark, base_dir)
    return DG.mood_validation(film_mood_scores_of(c), ST.current_mood_reactions(ST.effects(c.user_actions)))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

_MOODS = ["happy", "interested", "surprised", "sad", "disgusted", "afraid", "angry"]
_NAMES = ["Happy", "Interested", "Surprised", "Sad", "Disgusted", "Afraid", "Angry"]


def _vec(expr_of) -> str:
    return "[" + ", ".join(expr_of(m) for m in _MOODS) + "]"


GENRE_MOOD_CTE = """
gm_e as (select fg.film_id, g.mood_weights as mw from film_genres fg
         join genres g on g.genre_id = fg.genre_id and g.mood_weights is not null),
gm_a as (select film_id, """ + _vec(lambda m: f"sum(coalesce(mw['{m}'], 0.0))::double / count(*)") + """ as v
         from gm_e group by 1),
genre_moods as (select f.film_id, coalesce(a.v, [0.0,0.0,0.0,0.0,0.0,0.0,0.0]::double[]) as genre_moods
                from films f left join gm_a a using (film_id))
"""

GENRE_MOOD_SIGNAL_SQL = "with " + GENRE_MOOD_CTE + " select film_id, genre_moods from genre_moods"

LABEL_WEIGHTS_CTE = r"""
lw_r as (select keyword_id, keyword_name, assignment_type, assigned_moods,
                case when assignment_type = 'multi' then 1 else 0 end as t
         from keyword_labels where assignment_type in ('single', 'multi')),
lw_w as (select * from (select *, row_number() over (partition by keyword_name order by t desc, keyword_id desc) as rn
                        from lw_r) where rn = 1),
lw_parts as (select keyword_name,
                    list_transform(string_split(assigned_moods, ','),
                                   lambda p: lower(regexp_replace(p, '^\s+|\s+$', '', 'g'))) as ps
             from lw_w where assignment_type = 'multi'),
label_weights as (
  select keyword_name, lower(assigned_moods) as mood, 1.0::double as weight from lw_w
  where assignment_type = 'single' and assigned_moods is not null
  union all
  select distinct keyword_name, mood, weight from (
    select keyword_name, unnest(ps) as mood, round_even(1.0 / len(ps), 2)::double as weight from lw_parts)
  where mood is not null)
"""

KEYWORD_LABEL_WEIGHTS_SQL = "with " + LABEL_WEIGHTS_CTE + " select keyword_name, mood, weight from label_weights"

KEYWORD_MOOD_CTE = LABEL_WEIGHTS_CTE + """,
km_v as (select keyword_name as name, """ + _vec(
    lambda m: f"coalesce(sum(case when mood = '{m}' then weight end), 0.0)::double") + """ as mv
         from label_weights group by 1),
km_e as (select fk.film_id, v.mv from film_keywords fk
         join keywords k on k.keyword_id = fk.keyword_id
         join km_v v on v.name = k.name
         where fk.film_id in (select film_id from films)),
km_a as (select film_id, [""" + ", ".join(f"sum(mv[{i + 1}]) / count(*)" for i in range(7)) + """] as v
         from km_e group by 1),
keyword_moods as (select f.film_id, coalesce(a.v, [0.0,0.0,0.0,0.0,0.0,0.0,0.0]::double[]) as keyword_moods
                  from films f left join km_a a using (film_id))
"""

KEYWORD_MOOD_SIGNAL_SQL = "with " + KEYWORD_MOOD_CTE + " select film_id, keyword_moods from keyword_moods"

FILM_MOOD_CTE = GENRE_MOOD_CTE + "," + KEYWORD_MOOD_CTE + """,
film_moods as (select g.film_id,
  list_transform(range(7), lambda i: 0.6 * g.genre_moods[i + 1] + 0.4 * k.keyword_moods[i + 1]) as mood_vec
  from genre_moods g join keyword_moods k using (film_id))
"""

FILM_MOOD_SCORES_SQL = "with " + FILM_MOOD_CTE + " select film_id, mood_vec from film_moods"

OVERVIEW_TEXTS_SQL = r"""
select film_id, t as text from (
  select film_id, regexp_replace(coalesce(overview, '') || ' ' || coalesce(tagline, ''), '^\s+|\s+$', '', 'g') as t
  from films) where t <> ''
"""

REVIEW_TEXTS_SQL = r"""
with k as (select film_id, review_id, regexp_replace(content, '^\s+|\s+$', '', 'g') as t from film_reviews
           where film_id in (select film_id from films))
select film_id, string_agg(substr(t, 1, 500), ' ' order by review_id) as text
from k where t is not null and t <> '' group by 1
"""

MOOD_COVERAGE_SQL = "with " + FILM_MOOD_CTE + """,
names as (select * from (values """ + ", ".join(f"('{m}', {i})" for i, m in enumerate(_NAMES)) + """) t(mood, slot))
select n.mood, n.slot::int as slot, avg(f.mood_vec[n.slot + 1])::double as mean,
       max(f.mood_vec[n.slot + 1])::double as max,
       (select avg(case when list_max(mood_vec) > 0 then 1.0 else 0.0 end) from film_moods)::double as coverage
from names n cross join film_moods f group by n.mood, n.slot
"""

DOMINANT_MOOD_SQL = "with " + FILM_MOOD_CTE + """,
names as (select * from (values """ + ", ".join(f"('{m}', {i})" for i, m in enumerate(_NAMES)) + """) t(mood, slot))
select n.mood, count(*)::bigint as films from film_moods f
join names n on n.slot + 1 = list_position(f.mood_vec, list_max(f.mood_vec))
where list_max(list_transform(f.mood_vec, lambda x: abs(x))) > 0 group by 1
"""

MOOD_BOX_STATS_SQL = "with " + FILM_MOOD_CTE + """,
names as (select * from (values """ + ", ".join(f"('{m}', {i})" for i, m in enumerate(_NAMES)) + """) t(mood, slot)),
v as (select n.mood, f.mood_vec[n.slot + 1] as value from film_moods f cross join names n
      where f.mood_vec[n.slot + 1] > 0.01),
q as (select mood, count(*)::bigint as n, quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.5) as median,
             quantile_cont(value, 0.75) as q3 from v group by 1)
select q.mood, q.n, q.q1, q.median, q.q3,
       min(case when v.value >= q.q1 - 1.5 * (q.q3 - q.q1) then v.value end) as low,
       max(case when v.value <= q.q3 + 1.5 * (q.q3 - q.q1) then v.value end) as high
from q join v using (mood) group by q.mood, q.n, q.q1, q.median, q.q3
"""

MOOD_CORRELATION_SQL = "with " + FILM_MOOD_CTE + """,
names as (select * from (values """ + ", ".join(f"('{m}', {i})" for i, m in enumerate(_NAMES)) + """) t(mood, slot)),
nz as (select mood_vec from film_moods where list_max(mood_vec) > 0)
select a.mood as mood_a, b.mood as mood_b,
       case when stddev_pop(v[a.slot + 1]) > 0 and stddev_pop(v[b.slot + 1]) > 0
            then covar_pop(v[a.slot + 1], v[b.slot + 1]) / (stddev_pop(v[a.slot + 1]) * stddev_pop(v[b.slot + 1]))
       end::double as r
from names a cross join names b left join (select mood_vec as v from nz) on true
group by a.mood, a.slot, b.mood, b.slot
"""


def _mood_validation_sql() -> str:
    from .state import CURRENT_MOOD_REACTIONS_SQL

    return f"""
with mr as ({CURRENT_MOOD_REACTIONS_SQL}), fm as ({FILM_MOOD_SCORES_SQL}),
names as (select unnest({_NAMES}) as mood, unnest(range(1, 8)) as slot),
t as (select * from mr where mood in (select mood from names) and film_id in (select film_id from films)),
a as (select film_id, count(*) as n from t group by 1),
c as (select names.mood, a.film_id, count(t.film_id) as named, count(t.film_id) / any_value(a.n) as share
      from names cross join a left join t on t.film_id = a.film_id and t.mood = names.mood group by 1, 2),
j as (select c.*, fm.mood_vec[names.slot] as score from c join names using (mood) join fm using (film_id))
select names.mood, count(j.film_id) as films, coalesce(sum(j.named), 0)::bigint as tags,
       case when min(share) < max(share) and min(score) < max(score) then corr(share, score) end as r
from names left join j using (mood) group by 1
"""


MOOD_VALIDATION_SQL = _mood_validation_sql()
