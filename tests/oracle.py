"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

LANDING = ("raw_customer", "raw_agent", "raw_product", "raw_date", "raw_policy", "raw_claim",
           "raw_incident", "raw_renewal", "raw_transaction")


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDING:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landing_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") or type(v).__name__ == "Decimal":
        return float(f"{float(v):.{digits}g}")
    return v


def rows_of_spark(df, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def compare(df, con, sql: str, digits: int = 12) -> tuple[Counter, Counter]:
    """Rows only in Spark, rows only in the SQL result (empty when equal)."""
    a, b = rows_of_spark(df, digits), rows_of_sql(con, sql, digits)
    return a - b, b - a
