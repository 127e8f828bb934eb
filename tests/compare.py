"""Comparing a Spark result with a DuckDB statement over the same parquet feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def canonical(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None)
        if value.time() == dt.time(0):
            return value.date().isoformat()
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if hasattr(value, "tolist"):
        return canonical(value.tolist())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(canonical(v) for v in rec))
    return out


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')"
            )
    return con.execute(sql).df()


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Same multiset of rows over ``columns`` (default: the Spark result's columns)."""
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected frame lacks {missing}"
    a = sorted(rows_of(got, columns), key=sort_key)
    b = sorted(rows_of(expected, columns), key=sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n got      {x}\n expected {y}"
