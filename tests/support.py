"""Helpers shared by the tests: a local session, DuckDB views over raw
tables, and an order-insensitive comparison of results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(sf_path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table of ``sf_path``."""
    con = duckdb.connect()
    for p in sorted(glob.glob(os.path.join(sf_path, "*.parquet"))):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{p}')")
    return con


def _canon(v, digits: int):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NULL"
        return f"{round(v, digits):.{digits}f}"
    if isinstance(v, (np.floating,)):
        return _canon(float(v), digits)
    if isinstance(v, (np.integer,)):
        return str(int(v))
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}" if v == v.quantize(decimal.Decimal("0.01")) else str(v.normalize())
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _canon(v.asDict(recursive=False), digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_canon(x, digits) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_canon(x, digits)}" for k, x in sorted(v.items())) + "}"
    if v is pd.NaT:
        return "NULL"
    return str(v)


def rows_of(records, digits: int = 6) -> Counter:
    return Counter(tuple(_canon(v, digits) for v in r) for r in records)


def spark_rows(df, digits: int = 6) -> Counter:
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall(), digits)


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows, with
    the same column names in the same order."""
    cols, expected = duck_rows(con, sql, digits)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = spark_rows(df, digits)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(expected.values())} expected, {sum(got.values())} got;\n"
            f"missing {missing}\nextra {extra}"
        )
