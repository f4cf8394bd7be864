"""Compare a Spark result with the same question asked of DuckDB in plain SQL."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

from starhouse.schemas import RAW_TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every raw table as a view under its own name."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime):
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "num", round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql, ordered=False):
    """Same column names and the same rows (as a multiset unless ``ordered``)."""
    columns, expected = rows_of_sql(con, sql)
    assert list(df.columns) == list(columns), (df.columns, columns)
    actual = rows_of_spark(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        assert all(_close(x, y) for x, y in zip(a, e)), (a, e)
