"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("hits", "inbound_files", "storage_events", "job_events", "run_requests", "watched_jobs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "__int__") and type(value).__name__ == "Decimal":
        return str(value.normalize()) if value == value.to_integral() else str(value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(tables_dir: str, sql: str) -> Counter:
    con = duck(tables_dir)
    try:
        return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(tables_dir, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
