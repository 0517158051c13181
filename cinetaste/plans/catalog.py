"""Catalog upkeep: bring the stored films up to date, and check delivered tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as CT
from ..operators.details import latest_documents
from ..sources.versions import MOST_PARTS, Versions
from .common import catalog
from .details import LATEST_CTE

def stored_catalog(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame | None:
    """The catalog that earlier refreshes of this folder left, or None."""
    tables = Versions(spark, base_dir, out_root)
    version = tables.current("catalog")
    return CT.latest_rows(tables.read(version)) if version else None


def catalog_refresh(spark: SparkSession, base_dir: str, out_root: str | None = None, onward: bool = False) -> DataFrame:
    """Films with the values of their latest document, and which are new or changed.

    The result is stored for later runs: in full the first time, after that only rows that differ
    from what is stored, and nothing if none does. ``onward`` compares with the stored catalog, if
    there is one, instead of the delivered table of films. Films that are no longer delivered stay stored.
    """
    c = catalog(spark, base_dir)
    tables = Versions(spark, base_dir, out_root)
    version = tables.current("catalog")
    stored = CT.latest_rows(tables.read(version)) if version else None
    rows = CT.refreshed(stored if onward and stored is not None else c.films, latest_documents(c.film_details))
    values = rows.drop("status")
    if stored is None:
        tables.publish("catalog", [tables.write("catalog", values)])
        return rows
    changes = CT.not_in(values, stored).persist()
    try:
        if not changes.isEmpty():
            folders = [*version.folders, tables.write("catalog", changes)]
            if len(folders) > MOST_PARTS:
                folders = [tables.write("catalog", CT.latest_rows([spark.read.parquet(f) for f in folders]))]
            tables.publish("catalog", folders, after=version)
    finally:
        changes.unpersist()
    return rows


def catalog_audit(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """How many rows of each table break each rule. A table without a documented column stops the job.

    Each table is judged in one pass, which writes the broken rows as JSON to the stored table
    ``quarantine``, with their table and rule. The figures are counted there.
    """
    c = catalog(spark, base_dir)
    broken = {"films": CT.broken_films(c.films)}
    checks = [("films", rule) for rule in ("bad_date", "bad_average", "bad_adult")]
    more = {"film_genres": {"unknown_genre": (c.genres, "genre_id")}, "film_keywords": {"unknown_keyword": (c.keywords, "keyword_id")}}
    for name in CT.EDGES:
        parents = {"unknown_film": (c.films, "film_id")} | more.get(name, {})
        broken[name] = CT.broken_edges(c.table(name), parents)
        checks += [(name, rule) for rule in parents]
    tables = Versions(spark, base_dir, out_root)
    path = tables.write("quarantine", reduce(DataFrame.unionByName, (
        rows.select(F.lit(name).alias("table_name"), "*") for name, rows in broken.items())))
    tables.publish("quarantine", [path], after=tables.current("quarantine"))
    failed = spark.read.parquet(path).groupBy("table_name", "rule").agg(F.count("*").alias("failed"))
    sizes = {name: c.table(name).count() for name in broken}
    all_checks = spark.createDataFrame([(t, r, sizes[t]) for t, r in checks], "table_name string, rule string, checked long")
    return all_checks.join(failed, ["table_name", "rule"], "left").select(
        "table_name", "rule", "checked", F.coalesce("failed", F.lit(0)).alias("failed"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

CATALOG_REFRESH_SQL = "with " + LATEST_CTE + """
select coalesce(f.film_id, d.film_id) as film_id, """ + ", ".join(
    f"case when d.film_id is not null then d.{c} else f.{c} end as {c}" for c in CT.VALUES) + """,
  case when f.film_id is null then 'new' when d.film_id is not null and ("""  + " or ".join(
    f"d.{c} is distinct from f.{c}" for c in CT.VALUES) + """) then 'changed' else 'unchanged' end as status
from films f full join doc d on f.film_id = d.film_id
"""

CATALOG_AUDIT_SQL = " union all ".join(
    f"select '{t}' as table_name, '{rule}' as rule, count(*) as checked, count(*) filter (where {broken}) as failed from {t}"
    for t, rule, broken in [
        *[(t, "unknown_film", "film_id not in (select film_id from films)") for t in CT.EDGES],
        ("film_genres", "unknown_genre", "genre_id not in (select genre_id from genres)"),
        ("film_keywords", "unknown_keyword", "keyword_id not in (select keyword_id from keywords)"),
        ("films", "bad_date", """release_date is not null and not (regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')
            and release_date[1:4] <> '0000' and try_cast(release_date || '0000-01-01'[len(release_date) + 1:] as date) is not null)"""),
        ("films", "bad_average", "vote_average < 0 or vote_average > 10 or isnan(vote_average)"),
        ("films", "bad_adult", "adult not in (0, 1)")])
