"""Keeping the film catalog up to date from fetched documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a fetched document brings up to date.
VALUES = ["title", "original_language", "release_date", "runtime", "vote_average", "vote_count", "popularity"]


def same_values(a: str, b: str) -> Column:
    """Whether two joined rows agree in every value; null equals null and NaN equals NaN."""
    return reduce(Column.__and__, (F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in VALUES))


def refreshed(films: DataFrame, docs: DataFrame) -> DataFrame:
    """Every film of either table with its values now and ``status``: new, changed or unchanged.

    ``docs`` has one document per film, whose values replace those of ``films``, nulls included.
    """
    f = films.select("film_id", *VALUES, F.lit(True).alias("known")).alias("f")
    d = docs.select("film_id", *VALUES, F.lit(True).alias("known")).alias("d")
    fetched = F.col("d.known").isNotNull()
    status = F.when(F.col("f.known").isNull(), "new").when(fetched & ~same_values("f", "d"), "changed").otherwise("unchanged")
    return f.join(d, F.col("f.film_id") == F.col("d.film_id"), "full").select(
        F.coalesce("f.film_id", "d.film_id").alias("film_id"),
        *[F.when(fetched, F.col(f"d.{c}")).otherwise(F.col(f"f.{c}")).alias(c) for c in VALUES], status.alias("status"))


def latest_rows(parts: list[DataFrame]) -> DataFrame:
    """One row per film from tables of changes, oldest first: that of the latest table which has the film."""
    if len(parts) == 1:
        return parts[0]
    numbered = reduce(DataFrame.unionByName, (p.withColumn("_part", F.lit(i)) for i, p in enumerate(parts)))
    return numbered.groupBy("film_id").agg(F.max_by(F.struct(*[c for c in parts[0].columns if c != "film_id"]), "_part").alias("v")).select("film_id", "v.*")


def not_in(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows that ``stored`` lacks or has with other values."""
    return rows.alias("r").join(
        stored.alias("s"), (F.col("r.film_id") == F.col("s.film_id")) & same_values("r", "s"), "left_anti")


#: Tables whose films must be in the catalog, besides the rules below.
EDGES = ["film_genres", "film_keywords", "film_crew", "film_cast", "film_reviews"]


def real_date(s: Column) -> Column:
    """Whether the text is exactly yyyy, yyyy-MM or yyyy-MM-dd, with a year from 1 and a real month and day; null for null."""
    whole = F.concat(s, F.substring(F.lit("0000-01-01"), F.length(s) + 1, F.lit(10)))
    return F.when(s.isNotNull(), s.rlike(r"^\d{4}(-\d{2}(-\d{2})?)?\z") & (F.substring(s, 1, 4) != "0000")
                  & F.try_to_timestamp(whole, F.lit("yyyy-MM-dd")).isNotNull())


def broken_films(films: DataFrame) -> DataFrame:
    """``rule, row`` for every rule that a film's own values break; nulls break none."""
    rules = {"bad_date": ~real_date(F.col("release_date")), "bad_average": (F.col("vote_average") < 0) | (F.col("vote_average") > 10),
             "bad_adult": ~F.col("adult").isin(0, 1)}
    return _broken(films, rules)


def broken_edges(edges: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``rule, row`` for every row whose id is missing from its parent table.

    ``parents`` maps a rule to a table with unique ids and the name of the id in both tables.
    """
    rules, found = {}, edges.withColumn("_row", F.to_json(F.struct("*")))
    for rule, (parent, key) in parents.items():
        found = found.join(parent.select(key, F.lit(True).alias(rule)), key, "left")
        rules[rule] = F.col(key).isNotNull() & F.col(rule).isNull()
    return _broken(found, rules, F.col("_row"))


def _broken(rows: DataFrame, rules: dict[str, Column], row: Column | None = None) -> DataFrame:
    names = F.filter(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]), lambda r: r.isNotNull())
    return rows.select(F.explode(names).alias("rule"), (F.to_json(F.struct("*")) if row is None else row).alias("row"))
