"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

SQL_DIR = Path(__file__).resolve().parent.parent / "cinerank" / "plans" / "sql"
TABLES = (
    "movie_ratings", "rating_lines", "movies", "item_vectors", "user_vectors",
    "user_requests", "visitor_requests",
)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def normalize(value, digits: int = 9):
    if isinstance(value, Row):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    return value


def same_rows(df: DataFrame, sql: str, tables_dir: str) -> tuple[bool, str]:
    """Order-insensitive multiset comparison of column names and rows."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = df.collect()
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    a = Counter(normalize(r) for r in got)
    b = Counter(normalize(r) for r in expected)
    if a == b:
        return True, f"{len(got)} rows"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, f"{len(got)} vs {len(expected)} rows; spark only {only_spark}; sql only {only_sql}"
