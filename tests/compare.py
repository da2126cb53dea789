"""Comparison of job results with SQL statements run by DuckDB.

Rows are compared as multisets after normalising values: decimals and integers
exactly, doubles to a relative tolerance, timestamps as UTC instants, arrays
element by element.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RETAIL_TABLES = ("receipts", "receipt_lines", "stores", "products")
SHARED_TABLES = ("lineitem", "orders", "supplier", "part")


def duckdb_views(folder: str, tables=RETAIL_TABLES + SHARED_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_rows, sql_rows, digits: int = 9) -> tuple[bool, str]:
    a, b = normalise(spark_rows, digits), normalise(sql_rows, digits)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
                   f"only in spark {only_a}; only in sql {only_b}")


def plan_of(df) -> str:
    """Spark's plan of ``df`` as text, the result first and what it reads last."""
    return df._jdf.queryExecution().executedPlan().toString()
