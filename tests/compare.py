"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from pulseframe.sources.tables import PROJECT_TABLES

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def normalise(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - EPOCH
        return delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, dict):
        return tuple(sorted((normalise(k, digits), normalise(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, normalise(v, digits)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def duckdb_rows(sql: str, base: str, tables=PROJECT_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, base: str, digits: int = 6):
    got = sorted((tuple(normalise(v, digits) for v in r) for r in spark_rows(df)), key=repr)
    want = sorted((tuple(normalise(v, digits) for v in r) for r in duckdb_rows(sql, base)), key=repr)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs duckdb {w}"
