"""Comparison of Spark results with DuckDB reference SQL."""

import math
import os

import duckdb

TABLES = ("sale_events", "txn_messages", "product_catalog", "product_sales_current",
          "store_sales_current", "revenue_history", "consumer_offsets")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 2) if isinstance(v, float) else v))
                 for v in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, con, sql, ignore=()):
    """Same columns, and the same rows as a multiset (doubles to a relative 1e-9)."""
    cols = [c for c in spark_df.columns if c not in ignore]
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    assert [c for c in duck_cols if c not in ignore] == cols, (duck_cols, cols)
    idx = [duck_cols.index(c) for c in cols]
    expected = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    expected.sort(key=_key)
    got.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
