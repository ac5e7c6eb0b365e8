"""Comparison of Spark results with expected rows and with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from searchkin.schemas import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value, digits: int = 9):
    """A comparable form of a result value: floats rounded, times in UTC."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        r = round(value, digits)
        return 0.0 if r == 0 else r
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v, digits)) for k, v in value.items()))
    return value


def canon_rows(rows, digits: int = 9) -> list:
    out = [canon(tuple(r), digits) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df, columns=None) -> list:
    if columns:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, digits: int = 9):
    a = canon_rows(actual, digits)
    e = canon_rows(expected, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference:\n  got      {x!r}\n  expected {y!r}"


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 9):
    """Compare a Spark result with a DuckDB query over the same tables."""
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == df.columns, f"columns {df.columns} != {cols}"
    assert_same_rows(spark_rows(df), expected, digits)
