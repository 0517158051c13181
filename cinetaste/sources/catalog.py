"""Explicit schemas and readers for the catalog, detail documents and action log.

Every table is read with a declared schema, so a file whose columns drift fails
loudly instead of being silently re-typed, and so Catalyst can prune columns and
push filters into the Parquet scan without a schema-inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FILMS = _struct(
    ("film_id", L), ("title", S), ("original_title", S), ("original_language", S),
    ("release_date", S), ("runtime", I), ("vote_average", D), ("vote_count", L),
    ("popularity", D), ("overview", S), ("tagline", S), ("poster_path", S),
    ("budget", L), ("revenue", L), ("status", S), ("adult", I),
)
FILM_GENRES = _struct(("film_id", L), ("genre_id", I))
FILM_KEYWORDS = _struct(("film_id", L), ("keyword_id", L))
FILM_CREW = _struct(("film_id", L), ("person_id", L), ("job", S), ("name", S), ("popularity", D))
FILM_CAST = _struct(
    ("film_id", L), ("person_id", L), ("name", S), ("character", S),
    ("cast_order", I), ("popularity", D),
)
FILM_REVIEWS = _struct(
    ("review_id", S), ("film_id", L), ("author", S), ("content", S), ("rating", D),
)
KEYWORDS = _struct(("keyword_id", L), ("name", S))
GENRES = _struct(("genre_id", I), ("name", S), ("mood_weights", T.MapType(S, D, True)))
LOCALES = _struct(("code", S), ("kind", S), ("english_name", S))
KEYWORD_LABELS = _struct(
    ("keyword_id", L), ("keyword_name", S), ("movie_count", L), ("assigned_moods", S),
    ("assignment_type", S), ("confidence", S), ("short_reason", S),
)
USER_ACTIONS = _struct(
    ("event_id", L), ("user_id", L), ("ts", TS), ("ingested_at", TS), ("action", S),
    ("film_id", L), ("rating", I), ("moods", T.ArrayType(S, True)),
    ("provider_ids", T.ArrayType(I, True)), ("country", S), ("pref_key", S), ("pref_value", S),
)

_PROVIDER = _struct(
    ("provider_id", I), ("provider_name", S), ("logo_path", S), ("display_priority", I),
)
FILM_DETAILS = _struct(
    ("fetch_id", L), ("film_id", L), ("fetched_at", TS), ("title", S),
    ("original_language", S), ("release_date", S), ("runtime", I), ("vote_average", D),
    ("vote_count", L), ("popularity", D), ("overview", S), ("tagline", S), ("poster_path", S),
    ("genres", T.ArrayType(_struct(("id", I), ("name", S)))),
    ("keywords", T.ArrayType(_struct(("id", L), ("name", S)))),
    ("credits", _struct(
        ("cast", T.ArrayType(_struct(
            ("id", L), ("name", S), ("character", S), ("order", I), ("profile_path", S)))),
        ("crew", T.ArrayType(_struct(
            ("id", L), ("name", S), ("job", S), ("department", S), ("popularity", D),
            ("profile_path", S)))),
    )),
    ("production_countries", T.ArrayType(_struct(("iso_3166_1", S), ("name", S)))),
    ("videos", T.ArrayType(_struct(
        ("key", S), ("site", S), ("type", S), ("official", B), ("published_at", S)))),
    ("release_dates", T.ArrayType(_struct(
        ("iso_3166_1", S),
        ("release_dates", T.ArrayType(_struct(
            ("type", I), ("release_date", S), ("certification", S)))),
    ))),
    ("watch_providers", T.MapType(S, _struct(
        ("link", S), ("flatrate", T.ArrayType(_PROVIDER))), True)),
    ("reviews", T.ArrayType(_struct(
        ("author", S), ("author_details", _struct(("rating", D))), ("content", S)))),
)

SCHEMAS: dict[str, T.StructType] = {
    "films": FILMS,
    "film_genres": FILM_GENRES,
    "film_keywords": FILM_KEYWORDS,
    "film_crew": FILM_CREW,
    "film_cast": FILM_CAST,
    "film_reviews": FILM_REVIEWS,
    "film_details": FILM_DETAILS,
    "user_actions": USER_ACTIONS,
    "keywords": KEYWORDS,
    "genres": GENRES,
    "locales": LOCALES,
    "keyword_labels": KEYWORD_LABELS,
}


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one catalog table from ``{base_dir}/{name}.{fmt}`` with its declared schema.

    Parquet files name their own columns; one that lacks a declared column raises an error
    instead of filling it with nulls.
    """
    path = f"{base_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        missing = set(SCHEMAS[name].fieldNames()) - set(spark.read.parquet(path).columns)
        if missing:
            raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


class Catalog:
    """Lazy accessor for the tables under one directory.

    Each attribute is a fresh, lazily evaluated DataFrame; nothing is read until
    an action runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
