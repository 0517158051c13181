"""Feature jobs: each reads the catalog tables under ``base_dir`` and returns a DataFrame.

``film_feature_build`` is the offline build: it assembles the ten aligned feature
families into one table keyed by ``film_id``, writes it with the three fitted
projection models, and verifies the result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.vectors import zeros
from ..operators import features as FE
from ..operators.details import latest_documents
from ..operators.svd import SvdFit, truncated_svd
from ..sources.versions import Versions
from .common import catalog, inputs_key

#: Tables that the features are made from.
FEATURE_TABLES = ["films", "film_genres", "film_keywords", "film_crew", "film_cast", "genres"]

#: Tables that the keyword model is made from.
MODEL_TABLES = ["films", "film_keywords"]

FEATURE_COLUMNS = [
    "film_id", "row_index", "keyword_vec", "director_vec", "actor_vec", "genre_vec",
    "decade_vec", "lang_vec", "runtime_score", "popularity_score", "quality",
]


def dense_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.dense_index(catalog(spark, base_dir).films)


def keyword_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    return FE.keyword_tfidf(c.films, c.film_keywords)


def director_incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    return FE.director_incidence(c.films, c.film_crew)


def actor_incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    return FE.actor_incidence(c.films, c.film_cast)


def genre_multihot(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    return FE.genre_multihot(c.films, c.film_genres, c.genres)


def decade_onehot(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.decade_onehot(catalog(spark, base_dir).films)


def language_onehot(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.language_onehot(catalog(spark, base_dir).films)


def runtime_norm(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.runtime_norm(catalog(spark, base_dir).films)


def popularity_norm(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.popularity_norm(catalog(spark, base_dir).films)


def bayesian_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.bayesian_quality(catalog(spark, base_dir).films)


# --- projections -------------------------------------------------------------------------


def film_vectors(films: DataFrame, fit: SvdFit, name: str = "vec") -> DataFrame:
    """One vector per catalog film; films with an empty row get zeros."""
    proj = fit.projected.select(F.col("r").alias("film_id"), F.col("vec").alias("_v"))
    return films.select("film_id").join(proj, "film_id", "left").select(
        "film_id", F.coalesce(F.col("_v"), zeros(fit.k)).alias(name))


def fit_keyword_projection(films: DataFrame, film_keywords: DataFrame,
                           k: int = K.SVD_COMPONENTS) -> tuple[SvdFit, DataFrame]:
    idf = FE.keyword_idf(films, film_keywords)
    tfidf = FE.keyword_tfidf(films, film_keywords, idf)
    return truncated_svd(tfidf, "film_id", "keyword_id", "weight", k=k), idf


def fit_director_projection(films: DataFrame, crew: DataFrame, k: int = K.SVD_COMPONENTS) -> SvdFit:
    return truncated_svd(FE.director_incidence(films, crew), "film_id", "person_id", "value", k=k)


def fit_actor_projection(films: DataFrame, cast: DataFrame, k: int = K.SVD_COMPONENTS) -> SvdFit:
    return truncated_svd(FE.actor_incidence(films, cast), "film_id", "person_id", "value", k=k)


def keyword_svd_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    fit, _ = fit_keyword_projection(c.films, c.film_keywords)
    return film_vectors(c.films, fit)


def director_svd_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    return film_vectors(c.films, fit_director_projection(c.films, c.film_crew))


def actor_svd_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    c = catalog(spark, base_dir)
    return film_vectors(c.films, fit_actor_projection(c.films, c.film_cast))


def keyword_model_table(fit: SvdFit, idf: DataFrame) -> DataFrame:
    """Vocabulary, IDF and basis row per keyword: enough to project a new film."""
    return fit.basis.select(F.col("c").alias("keyword_id"), "loadings").join(
        idf, "keyword_id").select("keyword_id", "idf", "loadings")


def person_model_table(fit: SvdFit) -> DataFrame:
    return fit.basis.select(F.col("c").alias("person_id"), "loadings")


def projection_model_store(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Fit the keyword projection and store its model for later runs; returns the stored table."""
    c = catalog(spark, base_dir)
    key = inputs_key(spark, base_dir, MODEL_TABLES)
    fit, idf = fit_keyword_projection(c.films, c.film_keywords)
    tables = Versions(spark, base_dir, out_root)
    path = tables.write("keyword-model", keyword_model_table(fit, idf))
    tables.publish("keyword-model", [path], {"inputs": key, "width": fit.k}, after=tables.current("keyword-model"))
    return spark.read.parquet(path)


def stored_keyword_model(spark: SparkSession, base_dir: str, out_root: str | None = None) -> tuple[DataFrame, int]:
    """The keyword model that an earlier run stored for the present tables, or a new one; with its width."""
    build = latest_build(spark, base_dir, out_root)
    if build:
        return spark.read.parquet(build.paths["keyword_model"]), build.widths["keyword_vec"]
    tables = Versions(spark, base_dir, out_root)
    model = tables.current("keyword-model")
    if model is None or model.facts["inputs"] != inputs_key(spark, base_dir, MODEL_TABLES):
        projection_model_store(spark, base_dir, out_root)
        model = tables.current("keyword-model")
    return tables.read(model)[0], model.facts["width"]


def new_film_projection(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Films with a fetched document, placed in the keyword space by the stored model.

    The model is used as it is, without fitting it again. A film whose keywords it doesn't know gets zeros.
    """
    model, width = stored_keyword_model(spark, base_dir, out_root)
    docs = latest_documents(catalog(spark, base_dir).film_details).select("film_id", F.col("keywords.id").alias("keyword_ids"))
    return FE.fold_in(docs, model, width)


# --- the offline build -------------------------------------------------------------------


@dataclass
class FeatureBuild:
    features: DataFrame
    paths: dict[str, str]
    widths: dict[str, int]


def assemble_features(films: DataFrame, film_genres: DataFrame, genres: DataFrame,
                      keyword_fit: SvdFit, director_fit: SvdFit, actor_fit: SvdFit) -> DataFrame:
    """Left joins from the catalog: one row per film, every family present."""
    out = FE.dense_index(films)
    parts = [
        film_vectors(films, keyword_fit, "keyword_vec"),
        film_vectors(films, director_fit, "director_vec"),
        film_vectors(films, actor_fit, "actor_vec"),
        FE.genre_multihot(films, film_genres, genres),
        FE.decade_onehot(films).select("film_id", "decade_vec"),
        FE.language_onehot(films).select("film_id", "lang_vec"),
        FE.runtime_norm(films),
        FE.popularity_norm(films),
        FE.bayesian_quality(films),
    ]
    for p in parts:
        out = out.join(p, "film_id", "left")
    return out.select(*FEATURE_COLUMNS)


def build_features(spark: SparkSession, base_dir: str, out_root: str | None = None) -> FeatureBuild:
    """Make all features and models, and store them as one set that a later run finds."""
    key = inputs_key(spark, base_dir, FEATURE_TABLES)
    c = catalog(spark, base_dir)
    films = c.films
    # The three fits are independent chains of small jobs: submitted together, their stages
    # share the executors instead of leaving cores idle between passes.
    with ThreadPoolExecutor(max_workers=3) as pool:
        keyword = pool.submit(fit_keyword_projection, films, c.film_keywords)
        director = pool.submit(fit_director_projection, films, c.film_crew)
        actor = pool.submit(fit_actor_projection, films, c.film_cast)
        (kfit, idf), dfit, afit = keyword.result(), director.result(), actor.result()
    tables = Versions(spark, base_dir, out_root)
    paths = {name: tables.write("film-features", rows) for name, rows in {
        "keyword_model": keyword_model_table(kfit, idf), "director_model": person_model_table(dfit),
        "actor_model": person_model_table(afit),
        "features": assemble_features(films, c.film_genres, c.genres, kfit, dfit, afit)}.items()}
    widths = {"keyword_vec": kfit.k, "director_vec": dfit.k, "actor_vec": afit.k}
    tables.publish("film-features", list(paths.values()), {"inputs": key, "paths": paths, "widths": widths},
                   after=tables.current("film-features"))
    return FeatureBuild(spark.read.parquet(paths["features"]), paths, widths)


def latest_build(spark: SparkSession, base_dir: str, out_root: str | None = None) -> FeatureBuild | None:
    """The feature set that this or an earlier run stored, unless the tables have changed since."""
    found = Versions(spark, base_dir, out_root).current("film-features")
    if found is None or found.facts["inputs"] != inputs_key(spark, base_dir, FEATURE_TABLES):
        return None
    paths = found.facts["paths"]
    return FeatureBuild(spark.read.parquet(paths["features"]), paths, found.facts["widths"])


def verify_features(spark: SparkSession, films: DataFrame, paths: dict[str, str]) -> DataFrame:
    """One status row per stored artifact: exists, rows, expected rows, ok."""
    from pyspark.sql.utils import AnalysisException

    expected = films.select("film_id").distinct().count()
    rows = []
    for name in ["features", "keyword_model", "director_model", "actor_model"]:
        columns = [f"features.{c}" for c in FEATURE_COLUMNS[1:]] if name == "features" else []
        try:
            df = spark.read.parquet(paths[name])
        except (KeyError, AnalysisException):
            rows += [(n, False, 0, expected if n.startswith("features") else None, False) for n in [*columns, name]]
            continue
        if name == "features":
            filled = df.agg(F.count("*").alias(name), *[F.count(c).alias(f"features.{c}") for c in FEATURE_COLUMNS[1:]])
            rows += [(n, True, count, expected, count == expected) for n, count in filled.first().asDict().items()]
        else:
            n = df.count()
            rows.append((name, True, n, None, n > 0 or expected == 0))
    return spark.createDataFrame(
        rows, "artifact string, exists boolean, rows bigint, expected bigint, ok boolean")


def film_feature_build(spark: SparkSession, base_dir: str, out_root: str | None = None, rebuild: bool = False) -> DataFrame:
    """The aligned features of all films, built, stored and verified.

    A complete set that an earlier run stored for the present tables is used again unless ``rebuild``
    is set. The verification is stored as ``feature-report``, with whether such a set was found.
    """
    films = catalog(spark, base_dir).films
    found = latest_build(spark, base_dir, out_root)
    complete = found is not None and verify_features(spark, films, found.paths).where("not ok").isEmpty()
    build = found if complete and not rebuild else build_features(spark, base_dir, out_root)
    status = verify_features(spark, films, build.paths).withColumn("complete_before", F.lit(complete))
    tables = Versions(spark, base_dir, out_root)
    tables.publish("feature-report", [tables.write("feature-report", status)], after=tables.current("feature-report"))
    failed = status.where(~F.col("ok")).count()
    if failed:
        raise RuntimeError(f"feature verification failed for {failed} artifacts")
    return build.features


def feature_verify(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """One status row per artifact that the present tables need, as stored; nothing is built."""
    build = latest_build(spark, base_dir, out_root)
    status = verify_features(spark, catalog(spark, base_dir).films, build.paths if build else {})
    tables, maps = Versions(spark, base_dir, out_root), []
    for name in ["keyword-mood-map", "film-moods"]:
        version = tables.current(name)
        rows = version.facts["rows"] if version else 0
        maps.append((name, version is not None, rows, None, rows > 0))
    return status.unionByName(spark.createDataFrame(maps, status.schema))


def explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the variance in keywords, directors and actors that their stored projections keep."""
    c = catalog(spark, base_dir)
    build = latest_build(spark, base_dir) or build_features(spark, base_dir)
    n = c.films.count()
    families = {
        "keyword": (FE.keyword_tfidf(c.films, c.film_keywords), "keyword_id", "weight"),
        "director": (FE.director_incidence(c.films, c.film_crew), "person_id", "value"),
        "actor": (FE.actor_incidence(c.films, c.film_cast), "person_id", "value")}
    return reduce(DataFrame.unionByName, (
        FE.kept_variance(cells, term, value, build.features.select(F.col(f"{name}_vec").alias("vec")), n,
                         build.widths[f"{name}_vec"]).select(F.lit(name).alias("family"), "*")
        for name, (cells, term, value) in families.items()))


# --- reference SQL (DuckDB) for the exact families ---------------------------------------

DENSE_INDEX_SQL = """
select film_id, (row_number() over (order by film_id) - 1)::bigint as row_index from films
"""

KEYWORD_TFIDF_SQL = """
with e as (select film_id, keyword_id from film_keywords where film_id in (select film_id from films)),
n as (select count(*)::double as n from films),
tf as (select film_id, keyword_id, count(*)::double as tf from e group by 1, 2),
dfq as (select keyword_id, count(distinct film_id)::double as df from e group by 1),
w as (select tf.film_id, tf.keyword_id, tf.tf * (ln((1 + n.n) / (1 + dfq.df)) + 1) as w
      from tf join dfq using (keyword_id) cross join n)
select film_id, keyword_id, w / sqrt(sum(w * w) over (partition by film_id)) as weight from w
"""

DIRECTOR_INCIDENCE_SQL = """
select film_id, person_id, count(*)::double as value from film_crew
where job = 'Director' and film_id in (select film_id from films) group by 1, 2
"""

ACTOR_INCIDENCE_SQL = """
select film_id, person_id, count(*)::double as value from film_cast
where cast_order < 5 and film_id in (select film_id from films) group by 1, 2
"""

GENRE_MULTIHOT_SQL = """
with g as (select genre_id, row_number() over (order by genre_id) - 1 as slot from genres),
fs as (select fg.film_id, list(distinct g.slot) as slots from film_genres fg join g using (genre_id) group by 1)
select f.film_id,
       list_transform(range((select count(*) from genres)),
                      lambda i: case when list_contains(coalesce(fs.slots, []), i) then 1.0::double else 0.0::double end)
         as genre_vec
from films f left join fs using (film_id)
"""

DECADE_ONEHOT_SQL = """
with y as (
  select film_id,
         case when regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}')
              then substr(release_date, 1, 4)::int end as year
  from films),
s as (select film_id, (case when year is null then 14 when year < 1900 then 13 when year >= 2030 then 14
                            else (year - 1900) // 10 end)::int as slot from y)
select film_id, slot,
       list_transform(range(15), lambda i: case when i = slot then 1.0::double else 0.0::double end) as decade_vec
from s
"""

LANGUAGE_ONEHOT_SQL = """
with c as (select original_language, count(*) as n from films where original_language is not null group by 1),
t as (select original_language, (row_number() over (order by n desc, original_language) - 1)::int as slot
      from c qualify slot < 19),
s as (select f.film_id, coalesce(t.slot, 19)::int as slot from films f left join t using (original_language))
select film_id, slot,
       list_transform(range(20), lambda i: case when i = slot then 1.0::double else 0.0::double end) as lang_vec
from s
"""

RUNTIME_NORM_SQL = """
select film_id, case when runtime > 0 then least(runtime / 360.0, 1.0) else 0.0 end::double as runtime_score
from films
"""

POPULARITY_NORM_SQL = """
with p as (select film_id, case when popularity > 0 then ln(1 + popularity) else 0.0 end as p from films),
m as (select min(p) as lo, max(p) as hi from p)
select film_id, case when m.hi - m.lo <= 1e-9 then 0.0 else (p - m.lo) / (m.hi - m.lo) end::double
  as popularity_score
from p cross join m
"""

BAYESIAN_QUALITY_SQL = """
with b as (select film_id, coalesce(vote_count, 0)::double as v, coalesce(vote_average, 0)::double as r from films),
s as (select median(v) as m, avg(r) as c, count(*) as n from b where v > 0),
raw as (select film_id, (v * r + s.m * s.c) / (v + s.m) as raw, s.n as n from b cross join s),
mm as (select min(raw) as lo, max(raw) as hi from raw)
select film_id, case when n = 0 or mm.hi = mm.lo then 0.0 else (raw - mm.lo) / (mm.hi - mm.lo) end::double
  as quality
from raw cross join mm
"""
