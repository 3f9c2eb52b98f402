"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW = ["shoppers", "suppliers", "products", "purchase_orders", "order_lines", "segment_changes",
       "web_customers", "web_sales", "web_sales_changes", "query_log", "landing_lines", "nation", "region",
       "events"]


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = os.path.join(source, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in values]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, source: str, columns: list[str] | None = None) -> None:
    """Same columns (by name and order) and the same multiset of rows."""
    con = duck(source)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    expected = rows_of(rel.fetchall())
    got_cols = spark_df.columns
    assert got_cols == duck_cols, f"columns differ: {got_cols} vs {duck_cols}"
    if columns is not None:
        assert got_cols == columns
    got = rows_of(spark_df.collect())
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)} expected"
    for a, b in zip(got, expected):
        assert a == b, f"row differs:\n got      {a}\n expected {b}"
