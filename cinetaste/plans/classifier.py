"""Keyword mood classifier jobs: split, models, selection, inference and the mood map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classify as CL
from ..operators import moods as MO
from ..sources.versions import Versions
from .common import catalog, inputs_key
from .moods import emotion_words


def single_label_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.single_label_keywords(catalog(spark, base_dir).keyword_labels)


def keyword_label_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worksheet for the next hand labels: unlabelled keywords by use, with overviews to judge them by."""
    c = catalog(spark, base_dir)
    return CL.label_queue(c.keywords, c.keyword_labels, c.film_keywords, c.films)


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.label_distribution(catalog(spark, base_dir).keyword_labels)


def mood_label_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.mood_label_encoding(single_label_keywords(spark, base_dir))


def stratified_split(spark: SparkSession, base_dir: str, seed: int = 13) -> DataFrame:
    return CL.stratified_split(single_label_keywords(spark, base_dir), seed)


def keyword_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One unit-length embedding per distinct keyword name, labelled or not."""
    c = catalog(spark, base_dir)
    names = (c.keywords.select(F.col("name").alias("keyword_name"))
             .unionByName(c.keyword_labels.select("keyword_name")).where(F.col("keyword_name").isNotNull()).distinct())
    return CL.embed_names(names)


def labelled_splits(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """Split rows with their embeddings, and the class names."""
    single = single_label_keywords(spark, base_dir)
    names = CL.class_names(single)
    split = CL.stratified_split(single, 13).join(single.select("keyword_id", "keyword_name"), "keyword_id")
    return CL.for_fitting(CL.embed_names(split)), names


def _classifier_query(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    splits, names = labelled_splits(spark, base_dir)
    train = CL.with_label(splits.where(F.col("split") == "train"), names)
    scaler = CL.fit_robust_scaler(train)
    fitted = CL.fit(model, scaler.transform(train), names)
    held = splits.where(F.col("split").isin("validation", "test"))
    return fitted.predict(scaler.transform(held)).select("keyword_id", "split", "predicted", "probability")


def knn_mood_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return _classifier_query(spark, base_dir, "knn")


def svm_mood_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return _classifier_query(spark, base_dir, "svm")


def naive_bayes_mood_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return _classifier_query(spark, base_dir, "naive_bayes")


def logistic_mood_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return _classifier_query(spark, base_dir, "logistic")


def mlp_mood_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return _classifier_query(spark, base_dir, "mlp")


def baseline_mood_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    splits, names = labelled_splits(spark, base_dir)
    train = CL.with_label(splits.where(F.col("split") == "train"), names)
    held = splits.where(F.col("split").isin("validation", "test"))
    out = None
    for strategy in ("majority", "prior"):
        p = CL.fit(strategy, train, names).predict(held).select(
            F.lit(strategy).alias("strategy"), "keyword_id", "split", "predicted", "probability")
        out = p if out is None else out.unionByName(p)
    return out


def classifier_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourteen (model, scaling) rows; stored, and computed again when keywords or labels change."""
    key, tables = inputs_key(spark, base_dir, ["keywords", "keyword_labels"]), Versions(spark, base_dir)
    found = tables.current("leaderboard")
    if found is None or found.facts["inputs"] != key:
        splits, names = labelled_splits(spark, base_dir)
        try:
            path = tables.write("leaderboard", CL.leaderboard(splits, names))
        finally:
            splits.unpersist()
        found = tables.publish("leaderboard", [path], {"inputs": key}, after=found)
    return tables.read(found)[0]


def best_mood_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.best_model(classifier_leaderboard(spark, base_dir))


def scaling_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.scaling_impact(classifier_leaderboard(spark, base_dir))


def cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    single = single_label_keywords(spark, base_dir)
    names = CL.class_names(single)
    winner = best_mood_model(spark, base_dir).first()["model"]
    return CL.cross_validate(CL.embed_names(single), names, winner)


def knn_k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    splits, names = labelled_splits(spark, base_dir)
    return CL.knn_k_sweep(splits, names)


def embedding_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.embedding_projection(CL.embed_names(single_label_keywords(spark, base_dir)))


def _stand_in(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.stand_in_predictions(single_label_keywords(spark, base_dir))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.metrics(_stand_in(spark, base_dir))


def per_class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.per_class_report(_stand_in(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.confusion_matrix(_stand_in(spark, base_dir))


def error_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.error_analysis(_stand_in(spark, base_dir))


def inferred_keyword_moods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit the scaler and winning model on all single labels; score unlabeled names."""
    c = catalog(spark, base_dir)
    single = single_label_keywords(spark, base_dir)
    names = CL.class_names(single)
    winner = best_mood_model(spark, base_dir).first()["model"]
    train = CL.for_fitting(CL.with_label(CL.embed_names(single), names))
    scaler = CL.fit_robust_scaler(train)
    fitted = CL.fit(winner, scaler.transform(train).cache(), names)
    unlabeled = (c.keywords.select(F.col("name").alias("keyword_name")).distinct()
                 .join(c.keyword_labels.select("keyword_name"), "keyword_name", "left_anti")
                 .withColumn("keyword_id", F.xxhash64("keyword_name")))
    return CL.inferred_moods(fitted, scaler, CL.embed_names(unlabeled))


def keyword_mood_map_of(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = MO.keyword_label_weights(catalog(spark, base_dir).keyword_labels)
    inferred = inferred_keyword_moods(spark, base_dir).withColumnRenamed("probability", "weight")
    rest = inferred.join(labelled.select("keyword_name").distinct(), "keyword_name", "left_anti")
    return labelled.unionByName(rest)


def keyword_mood_map(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """One map of lower-case mood to weight per keyword name.

    Stored as JSON, one entry per line, beside the leaderboard as CSV with a header.
    """
    tables = Versions(spark, base_dir, out_root)
    root = tables.new_folder("keyword-mood-map")
    classifier_leaderboard(spark, base_dir).coalesce(1).write.option("header", True).csv(f"{root}/leaderboard")
    mood_map = keyword_mood_map_of(spark, base_dir).groupBy("keyword_name").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("mood", "weight")))).alias("moods"))
    mood_map.write.json(f"{root}/keyword_mood_map")
    stored = spark.read.schema(mood_map.schema).json(f"{root}/keyword_mood_map")
    tables.publish("keyword-mood-map", [root], {"rows": stored.count()}, after=tables.current("keyword-mood-map"))
    return stored


def keyword_mood_training(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Train and select a model, infer moods for unlabelled keywords, and export the keyword mood map."""
    return keyword_mood_map(spark, base_dir, out_root)


def film_mood_build(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """All four signals (genre rules, keyword mood map, overview and review emotion), mixed and stored."""
    c = catalog(spark, base_dir)
    genre = MO.genre_mood_signal(c.films, c.film_genres, c.genres)
    weights = keyword_mood_map_of(spark, base_dir)
    keyword = MO.keyword_mood_signal(c.films, c.film_keywords, c.keywords, weights)
    words = emotion_words(spark, base_dir)
    ov = MO.word_emotion_scores(MO.overview_texts(c.films), words)
    rv = MO.word_emotion_scores(MO.review_texts(c.films, c.film_reviews), words)
    scores = MO.combine_mood_signals(genre, keyword, ov, rv)
    tables = Versions(spark, base_dir, out_root)
    path = tables.write("film-moods", scores)
    stored = spark.read.parquet(path)
    tables.publish("film-moods", [path], {"rows": stored.count()}, after=tables.current("film-moods"))
    return stored


# --- reference SQL (DuckDB) ----------------------------------------------------------------

SINGLE_LABEL_KEYWORDS_SQL = """
select keyword_id, keyword_name, assigned_moods as mood from keyword_labels where assignment_type = 'single'
"""

LABEL_DISTRIBUTION_SQL = r"""
with parts as (
  select keyword_id, assignment_type,
         case when assignment_type in ('single', 'multi') and assigned_moods is not null
              then list_distinct(list_transform(string_split(assigned_moods, ','),
                     lambda p: upper(substr(regexp_replace(p, '^\s+|\s+$', '', 'g'), 1, 1))
                               || lower(substr(regexp_replace(p, '^\s+|\s+$', '', 'g'), 2))))
              else [null::varchar] end as ms
  from keyword_labels),
e as (select keyword_id, assignment_type, unnest(ms) as mood from parts),
c as (select assignment_type, mood, count(distinct keyword_id) as rows from e group by all),
t as (select assignment_type, count(*) as n from keyword_labels group by 1),
imb as (select max(rows) / min(rows) as imbalance from c where assignment_type = 'single')
select c.assignment_type, c.mood, c.rows::bigint as rows, c.rows / t.n as share,
       case when c.assignment_type = 'single' then (select imbalance from imb) end::double as imbalance
from c join t using (assignment_type)
"""

MOOD_LABEL_ENCODING_SQL = """
select mood, (row_number() over (order by mood collate "binary") - 1)::int as class_index
from (select distinct assigned_moods as mood from keyword_labels where assignment_type = 'single')
"""

STAND_IN_CTE = """
pred as (select keyword_id, assigned_moods as mood,
                (['Afraid','Angry','Disgusted','Happy','Interested','Sad','Surprised'])[(keyword_id % 7) + 1] as predicted
         from keyword_labels where assignment_type = 'single'),
classes as (select mood as label from pred union select predicted from pred),
per as (select c.label,
          coalesce((select count(*) from pred where mood = c.label and predicted = c.label)::double
                   / nullif((select count(*) from pred where predicted = c.label), 0), 0) as precision,
          coalesce((select count(*) from pred where mood = c.label and predicted = c.label)::double
                   / nullif((select count(*) from pred where mood = c.label), 0), 0) as recall,
          (select count(*) from pred where mood = c.label)::bigint as support
        from classes c),
per_f as (select *, case when precision + recall > 0 then 2 * precision * recall / (precision + recall) else 0 end as f1
          from per)
"""

CLASSIFICATION_METRICS_SQL = "with " + STAND_IN_CTE + """
select (select count(*) from pred)::bigint as rows,
       (select avg(case when mood = predicted then 1.0 else 0.0 end) from pred)::double as accuracy,
       avg(precision)::double as macro_precision, avg(recall)::double as macro_recall, avg(f1)::double as macro_f1
from per_f
"""

PER_CLASS_REPORT_SQL = "with " + STAND_IN_CTE + """
select label, precision::double as precision, recall::double as recall, f1::double as f1, support from per_f
union all
select 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::bigint from per_f
union all
select 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::bigint from per_f
"""

CONFUSION_MATRIX_SQL = "with " + STAND_IN_CTE + """
select a.label as true_mood, b.label as predicted_mood,
       (select count(*) from pred where mood = a.label and predicted = b.label)::bigint as count
from classes a cross join classes b
"""

ERROR_ANALYSIS_SQL = "with " + STAND_IN_CTE + """,
e as (select mood as true_mood, predicted as predicted_mood, count(*) as count from pred
      where mood <> predicted group by 1, 2)
select rank::int as rank, true_mood, predicted_mood, count::bigint as count,
       (select avg(case when mood <> predicted then 1.0 else 0.0 end) from pred)::double as error_rate
from (select *, row_number() over (order by count desc, true_mood, predicted_mood) as rank from e) where rank <= 10
"""

KEYWORD_LABEL_QUEUE_SQL = """
with uses as (select k.keyword_id, k.name, f.film_id, f.overview, f.popularity, regexp_matches(coalesce(f.overview, ''), '[^ \\t\\r\\n]') as told
  from keywords k join film_keywords using (keyword_id) join films f using (film_id)
  where k.name not in (select keyword_name from keyword_labels)),
best as (select *, row_number() over (partition by keyword_id, told order by popularity desc nulls last, film_id) as n from uses)
select keyword_id, name, count(*) as movie_count, row_number() over (order by count(*) desc, keyword_id) as position,
       coalesce(list(film_id order by n) filter (told and n <= 3), []) as film_ids,
       coalesce(list(overview order by n) filter (told and n <= 3), []) as overviews
from best group by 1, 2
"""
