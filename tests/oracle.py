"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Rows are compared as multisets after normalising values: timestamps to UTC
microseconds, decimals and floats to rounded floats (NaN equal to NaN), arrays to
tuples. Column names and order must match.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "raw_sales user_accounts sale_corrections spec_files runbook_files manifest_files asset_owners "
    "incidents fix_attempts run_steps"
).split()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in rows)


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str, show: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    sc, sr = rows_of_spark(spark_df)
    dc, dr = rows_of_duck(con, sql)
    if sc != dc:
        return f"columns differ: {sc} vs {dc}"
    if sr == dr:
        return None
    only_s = list((sr - dr).elements())[:show]
    only_d = list((dr - sr).elements())[:show]
    return (
        f"{sum(sr.values())} spark rows vs {sum(dr.values())} duckdb rows; "
        f"only spark: {only_s}; only duckdb: {only_d}"
    )
