"""Catalog diagnostics over the exact feature families: ranges, similarity and quality spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import diagnostics as DG
from ..operators import features as FE
from ..operators.products import best_products
from ..session import durable
from .common import catalog
from .features import (
    BAYESIAN_QUALITY_SQL, DECADE_ONEHOT_SQL, GENRE_MULTIHOT_SQL, KEYWORD_TFIDF_SQL, LANGUAGE_ONEHOT_SQL, POPULARITY_NORM_SQL,
    RUNTIME_NORM_SQL,
)


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, width, min, max and non-zero coverage of the six exact families."""
    c = catalog(spark, base_dir)
    films = c.films
    return DG.feature_summary({
        "genre": (FE.genre_multihot(films, c.film_genres, c.genres), "genre_vec"),
        "decade": (FE.decade_onehot(films), "decade_vec"),
        "language": (FE.language_onehot(films), "lang_vec"),
        "runtime": (FE.runtime_norm(films), "runtime_score"),
        "popularity": (FE.popularity_norm(films), "popularity_score"),
        "quality": (FE.bayesian_quality(films), "quality"),
    })


def film_similarity(spark: SparkSession, base_dir: str, film_ids: list[int] | None = None) -> DataFrame:
    """Guarded genre-vector cosine of every ordered pair of a chosen set of films.

    The default set is the 20 most popular films (null popularity last, ties by id).
    """
    c = catalog(spark, base_dir)
    ids = film_ids if film_ids is not None else DG.top_popular_ids(c.films, 20)
    return DG.film_similarity(FE.genre_multihot(c.films, c.film_genres, c.genres), ids)


def similar_films(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every film, the ``k`` films whose keywords are most like its own."""
    c = catalog(spark, base_dir)
    cells = durable(FE.keyword_tfidf(c.films, c.film_keywords).select(F.col("film_id").alias("row"), F.col("keyword_id").alias("term"), F.col("weight").alias("value")))
    itself = cells.select("row", F.col("row").alias("col")).distinct()
    return best_products(cells, cells.withColumnRenamed("row", "col"), itself, k).select(
        F.col("row").alias("film_id"), F.col("rank").cast("int").alias("rank"), F.col("col").alias("similar_film_id"), F.col("value").alias("similarity"))


def quality_histogram(spark: SparkSession, base_dir: str, bins: int = 100) -> DataFrame:
    """Bayesian quality in equal-width bins, last bin closed, with mean and exact median."""
    return DG.quality_histogram(spark, FE.bayesian_quality(catalog(spark, base_dir).films), bins)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

SIMILAR_FILMS_SQL = "with w as materialized (" + KEYWORD_TFIDF_SQL + """),
s as (select a.film_id, b.film_id as other, round(sum(a.weight * b.weight), 9) as v
      from w a join w b using (keyword_id) where a.film_id <> b.film_id group by 1, 2)
select film_id, rank::int as rank, other as similar_film_id, v as similarity from (
  select *, row_number() over (partition by film_id order by v desc, other) as rank from s where v > 0)
where rank <= 10
"""

QUALITY_HISTOGRAM_SQL = "with quality as (" + BAYESIAN_QUALITY_SQL + """),
st as (select min(quality) as lo, max(quality) as hi, avg(quality) as mean, median(quality) as median
       from quality),
b as (select case when st.hi > st.lo
                  then least(floor((quality - st.lo) / ((st.hi - st.lo) / 100.0))::int, 99) else 0 end as bin
      from quality, st),
c as (select bin, count(*) as n from b group by bin)
select g.bin::int as bin, st.lo + g.bin * (st.hi - st.lo) / 100.0 as lo,
       st.lo + (g.bin + 1) * (st.hi - st.lo) / 100.0 as hi,
       coalesce(c.n, 0)::bigint as count, st.mean, st.median
from range(100) g(bin) cross join st left join c on c.bin = g.bin
"""


def _family(name: str, sql: str, col: str, is_vec: bool) -> str:
    v = col if is_vec else f"[{col}]"
    return f"""
select '{name}' as feature, count(*)::bigint as rows, max(len({v}))::int as width,
       min(list_min({v}))::double as min, max(list_max({v}))::double as max,
       avg(case when len(list_filter({v}, lambda x: x <> 0)) > 0 then 1.0 else 0.0 end)::double as coverage
from ({sql}) f"""


FEATURE_SUMMARY_SQL = " union all ".join([
    _family("genre", GENRE_MULTIHOT_SQL, "genre_vec", True),
    _family("decade", DECADE_ONEHOT_SQL, "decade_vec", True),
    _family("language", LANGUAGE_ONEHOT_SQL, "lang_vec", True),
    _family("runtime", RUNTIME_NORM_SQL, "runtime_score", False),
    _family("popularity", POPULARITY_NORM_SQL, "popularity_score", False),
    _family("quality", BAYESIAN_QUALITY_SQL, "quality", False),
])

FILM_SIMILARITY_SQL = "with g as (" + GENRE_MULTIHOT_SQL + """),
chosen as (select film_id from films order by popularity desc nulls last, film_id limit 20),
v as (select film_id, genre_vec from g where film_id in (select film_id from chosen))
select a.film_id as film_a, b.film_id as film_b,
       list_inner_product(a.genre_vec, b.genre_vec)
         / (sqrt(list_inner_product(a.genre_vec, a.genre_vec)) * sqrt(list_inner_product(b.genre_vec, b.genre_vec))
            + 1e-9) as similarity
from v a, v b
"""
