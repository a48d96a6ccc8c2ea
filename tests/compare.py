"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import numpy as np

TABLES = ["order_products", "shop_orders", "products", "aisles", "departments"]


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the five inputs under ``root`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def spark_rows(df, digits: int = 6):
    rows = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    return sorted(rows, key=_key)


def duck_rows(con, sql: str, digits: int = 6):
    rows = [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]
    return sorted(rows, key=_key)


def assert_same(df, con, sql: str, digits: int = 6):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != duckdb {w}"
