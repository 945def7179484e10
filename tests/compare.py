"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

from pkgledger.tables import SCHEMAS, table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        p = table_path(data_dir, name)
        if Path(p).exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"spark-only {len(list((a - b).elements()))}: {only_a}\nsql-only {len(list((b - a).elements()))}: {only_b}"
