"""Helpers shared by the tests: data folders, DuckDB views and comparisons."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["flight_records", "plane_registry", "airport_list"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the three raw tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 9):
    """Rows as sorted tuples with floats rounded and times as UTC text."""
    out = [tuple(_value(v, digits) for v in row) for row in rows]
    return sorted(out, key=_sort_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(folder: str, sql: str):
    con = duck_connection(folder)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same_rows(df, folder: str, sql: str, digits: int = 9) -> None:
    """The Spark result and the DuckDB statement give the same rows."""
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = normalise(spark_rows(df), digits)
    want = normalise(expected, digits)
    if got != want:
        only_got = [r for r in got if r not in want][:5]
        only_want = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in Spark {only_got}; "
            f"only expected {only_want}"
        )
