"""Shared test helpers: DuckDB runs and order-insensitive comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = (
    "geolocation", "customers", "sellers", "products", "product_category_name_translation",
    "order_headers", "order_items", "order_payments", "order_reviews", "price_adjustments",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), f"sf{scale}")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL in DuckDB with every table registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, datetime.datetime):
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return ("list", tuple(_norm(x) for _, x in sorted(v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "list" and b[0] == "list" and len(a[1]) == len(b[1]):
        return all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple((x[0], round(x[1], 4)) if x[0] == "num" else x for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9, abs_=1e-6):
    """Compare two bags of rows, ignoring order, with a float tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i} widths differ: {x} vs {y}"
        assert all(_close(p, q, rel, abs_) for p, q in zip(x, y)), f"row {i} differs: {x} vs {y}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_matches_sql(df, data_dir: str, sql: str, rel=1e-9, abs_=1e-6):
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_rows(spark_rows(df), expected, rel, abs_)
