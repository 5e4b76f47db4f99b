"""Compare a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["pos_sales", "sales_export_lines", "product_master", "store_master", "calendar_days",
          "product_history"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def key(row):
    """Sort key; floats are rounded so that rounding noise cannot reorder rows."""
    return tuple((x is None, str(type(x)),
                  float(f"{x:.6g}") if isinstance(x, float) else (x if x is not None else 0))
                 for x in row)


def same_value(a, b) -> bool:
    """Equal, with floats equal up to a relative 1e-9 (absolute 1e-9 near zero)."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)


def duck_rows(data_dir, sql):
    rows = duck(data_dir).execute(sql).fetchall()
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)


def assert_same(df, data_dir, sql, columns=None):
    got = spark_rows(df if columns is None else df.select(*columns))
    want = duck_rows(data_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b)), f"{a} != {b}"
