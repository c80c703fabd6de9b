"""Compare a Spark result with reference SQL run by DuckDB over the same
Parquet tables, as multisets of rows with a small tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from collections.abc import Iterable
from decimal import Decimal

import duckdb

TABLES = ("offers", "subscribers", "invoices", "invoice_feed", "usage_daily", "subscriber_changes", "acquired_subscribers")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float, int)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        v = v.values()
    if isinstance(v, Iterable) and not isinstance(v, (str, bytes, bytearray)):
        return tuple(map(_norm, v))
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    got = rel.columns
    assert [c.lower() for c in got] == [c.lower() for c in columns], (got, columns)
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql):
    left = Counter(rows_of_spark(df))
    right = Counter(rows_of_sql(con, sql, df.columns))
    only_spark = left - right
    only_sql = right - left
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} rows only in SQL, e.g. {list(only_sql)[:3]}")
