"""Compare a Spark result with the rows of reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

from taxonspark.plans.sql import SQL_DIR

TABLES = (
    "families",
    "genera",
    "species",
    "specimens",
    "environments",
    "cultivation_records",
    "taxon_changes",
    "conservation_assessments",
    "context_requests",
    "arrivals",
)


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def duckdb_rows(dataset_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(dataset_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in rows)


def differences(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when both are the same multiset of rows; else a short description."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
        f"only in spark: {only_spark}\nonly in sql: {only_sql}"
    )
