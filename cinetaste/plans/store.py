"""The feature store: the aligned feature table, built once and read back.

Ranking and profile jobs need every feature family, including the three SVD
projections.  ``film_features`` builds and stores the set the first time it is
asked for, then serves the stored copy, in later runs too, until a table changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import features as FE
from ..operators import moods as MO
from ..sources.versions import Versions
from .common import Catalog, catalog, inputs_key


def exact_features(c: Catalog) -> DataFrame:
    """The exact families (no projections), one row per catalog film."""
    films = c.films
    out = FE.genre_multihot(films, c.film_genres, c.genres)
    for part in [
        FE.decade_onehot(films).select("film_id", "decade_vec"),
        FE.language_onehot(films).select("film_id", "lang_vec"),
        FE.runtime_norm(films),
        FE.popularity_norm(films),
        FE.bayesian_quality(films),
    ]:
        out = out.join(part, "film_id")
    return out


def exact_widths(c: Catalog) -> dict[str, int]:
    from ..functions import constants as K

    return {"genre_vec": c.genres.count(), "decade_vec": K.DECADE_WIDTH, "lang_vec": K.LANGUAGE_WIDTH}


def film_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """All ten families plus ``mood_vec`` (rules-only mood scores); with vector widths."""
    from .features import FEATURE_TABLES, build_features, latest_build

    key = inputs_key(spark, base_dir, [*FEATURE_TABLES, "keywords", "keyword_labels"])
    tables = Versions(spark, base_dir)
    found = tables.current("serving-features")
    if found is None or found.facts["inputs"] != key:
        build = latest_build(spark, base_dir) or build_features(spark, base_dir)
        c = catalog(spark, base_dir)
        genre = MO.genre_mood_signal(c.films, c.film_genres, c.genres)
        keyword = MO.keyword_mood_signal(c.films, c.film_keywords, c.keywords,
                                         MO.keyword_label_weights(c.keyword_labels))
        path = tables.write("serving-features", build.features.join(MO.film_mood_scores(genre, keyword), "film_id", "left"))
        found = tables.publish("serving-features", [path], {"inputs": key, "widths": build.widths | exact_widths(c)}, after=found)
    return tables.read(found)[0], found.facts["widths"]
