"""Compare a Spark query result with a SQL statement run in DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["dim_supplier", "dim_product", "dim_store", "fact_promotions", "fact_sales", "fact_inventory",
          "fact_demand", "fact_orders", "fact_supplier_deliveries", "scenarios"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6g}") if isinstance(x, float) else (2, str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()], df.columns


def compare(spark_df, con, sql, ordered=False, tol=1e-9):
    """Return a list of differences (empty when the results agree)."""
    left, cols = rows_of_spark(spark_df)
    res = con.execute(sql)
    right_cols = [d[0] for d in res.description]
    right = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in right_cols]:
        problems.append(f"columns {cols} != {right_cols}")
        return problems
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) > 5:
                break
    return problems
