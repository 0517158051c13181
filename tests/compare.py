"""Compare a Spark result with a DuckDB result of the same SQL over the same files."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "films", "film_genres", "film_keywords", "film_crew", "film_cast", "film_reviews",
    "film_details", "user_actions", "keywords", "genres", "locales", "keyword_labels",
]


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if hasattr(v, "as_tuple") and not isinstance(v, (str, bytes)):  # Decimal
        return _norm(float(v), places)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, cols):
    out = []
    for r in df.collect():
        d = r.asDict(recursive=False)
        out.append(tuple(d[c] for c in cols))
    return out


def assert_same(spark_df, base_dir: str, sql: str, places: int = 6):
    cols, drows = duck(base_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    srows = rows_of_spark(spark_df, spark_df.columns)
    a = sorted((tuple(_norm(v, places) for v in r) for r in srows), key=repr)
    b = sorted((tuple(_norm(v, places) for v in r) for r in drows), key=repr)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    mism = [(x, y) for x, y in zip(a, b) if not _close(x, y, places)]
    assert not mism, f"{len(mism)} rows differ, first: {mism[:3]}"


def _close(x, y, places) -> bool:
    """Equal, with floats allowed one unit apart in the last compared place (rounding boundaries)."""
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= 10 ** -places * 1.5
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, places) for p, q in zip(x, y))
    return x == y


def data_dir(name: str) -> str:
    """A folder of test tables, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
