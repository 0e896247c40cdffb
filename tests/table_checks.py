"""Helpers of the tests: where the test tables lie, and comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["debt_balances", "client_kpi", "branches", "client_names", "employees", "job_changes",
          "order_headers", "order_lines", "line_changes", "cat_objects", "cat_columns",
          "cat_index_columns"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return f"{data_root()}/{scale}"


def duck_query(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.00000001"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, folder: str):
    """The Spark frame and the DuckDB query give the same multiset of rows and the same columns."""
    cols, expected = duck_query(sql, folder)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = as_bag(tuple(r) for r in df.collect())
    want = as_bag(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
