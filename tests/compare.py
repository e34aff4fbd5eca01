"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

INPUT_TABLES = ["ledger_entries", "saved_prices", "trade_ticks", "tick_payloads", "ohlc_bars", "pair_map", "bar_sources"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4e}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def compare(spark_df, folder: str, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark rows and the reference rows (empty when equal)."""
    ref_cols, ref_rows = duckdb_rows(folder, sql)
    cols = spark_df.columns
    problems = []
    if [c.lower() for c in ref_cols] != [c.lower() for c in cols]:
        return [f"columns differ: spark={cols} reference={ref_cols}"]
    got = sorted([tuple(_norm(v) for v in r) for r in spark_df.collect()], key=_sort_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in ref_rows], key=_sort_key)
    if len(got) != len(exp):
        problems.append(f"row count: spark={len(got)} reference={len(exp)}")
    for g, e in zip(got, exp):
        if not all(_close(a, b) for a, b in zip(g, e)):
            problems.append(f"spark={g}\n   ref={e}")
            if len(problems) >= max_report:
                break
    return problems
