"""Compare a Spark result with DuckDB running the expected-result SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("measurements", "station_pages", "station_details", "sensor_days", "daily_export", "day_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")  # sums in another order differ in the last digits
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame equals the SQL result (as a multiset, or in order)."""
    got = spark_rows(df)
    con = duck(tables_dir)
    want = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert list(df.columns) == names, (df.columns, names)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalized(got), normalized(want)
        assert g == w, {"only_spark": list((g - w).items())[:5], "only_sql": list((w - g).items())[:5]}
    return len(got)
