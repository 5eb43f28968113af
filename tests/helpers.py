"""Comparison helpers: a Spark result against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over the tables in ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return _norm(float(v)) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "to_pydatetime"):
        return _norm(v.to_pydatetime())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def rows_of_duckdb(base_dir: str, sql: str, columns):
    names, rows = duckdb_rows(base_dir, sql)
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def rows_of_spark(df, columns):
    return [tuple(_norm(x) for x in (r[c] for c in columns)) for r in df.select(*columns).collect()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, base_dir: str, sql: str):
    columns = spark_df.columns
    expected = rows_of_duckdb(base_dir, sql, columns)
    actual = rows_of_spark(spark_df, columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
