"""Comparing a Spark result with the same question asked of DuckDB.

DuckDB reads the same Parquet files, registered as views under the shop's
table names, and runs a query's reference SQL. Rows are compared as
multisets after normalizing types (decimals and floats to rounded floats,
timestamps and dates to ISO text).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SHOP_TABLES = ("categories", "products", "customers", "shop_orders", "order_items", "order_events", "product_changes",
               "customer_changes", "etl_control")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal(1).scaleb(-digits)))
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def rows_of_spark(df, digits: int = 4) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 4) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in row) for row in con.sql(sql).fetchall()]


def _split(row: tuple) -> tuple[tuple, tuple]:
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    approx = tuple(v for v in row if isinstance(v, float))
    return exact, approx


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality; floating-point values compare within ``rel``."""
    a = Counter(_split(r)[0] for r in spark_rows)
    b = Counter(_split(r)[0] for r in duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{len(spark_rows)} vs {len(duck_rows)} rows; only in Spark: {only_a}; "
                             f"only in SQL: {only_b}")
    groups_a: dict = {}
    groups_b: dict = {}
    for rows, groups in ((spark_rows, groups_a), (duck_rows, groups_b)):
        for r in rows:
            exact, approx = _split(r)
            groups.setdefault(exact, []).append(approx)
    for key, values in groups_a.items():
        for x, y in zip(sorted(values), sorted(groups_b[key])):
            for u, v in zip(x, y):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (key, x, y)
