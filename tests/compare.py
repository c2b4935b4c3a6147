"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import collections
import decimal
import os

import duckdb

from firmlens.sources.tables import TABLES


def canonical(value):
    """A hashable, order-preserving form of a value from either engine."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, float):
        return round(value, 9)
    return value


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def assert_same_rows(df, folder: str, sql: str):
    spark_rows = [tuple(canonical(v) for v in row) for row in df.collect()]
    columns, duck = duckdb_rows(folder, sql)
    assert list(df.columns) == list(columns), (df.columns, columns)
    expected = collections.Counter(tuple(canonical(v) for v in row) for row in duck)
    got = collections.Counter(spark_rows)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
