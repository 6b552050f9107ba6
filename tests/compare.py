"""Run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else repr(v)) for v in row)


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False, tol: float = 1e-6):
    columns, expected = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns], (spark_df.columns, columns)
    actual = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    expected = [tuple(_norm(v) for v in row) for row in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual.sort(key=_key)
        expected.sort(key=_key)
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, e)
            else:
                assert x == y, (a, e)
