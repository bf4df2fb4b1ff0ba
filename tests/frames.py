"""Order-free comparison of query results and reference SQL results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = [
    "sensor_messages", "signal_catalog", "company_messages", "follower_lines", "hire_lines",
    "vote_rows", "aircraft_rows", "keyed_values", "progress_events",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``data_dir`` as a view of the same name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _cell(v, digits: int):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), digits)
    if hasattr(v, "item"):
        return _cell(v.item(), digits)
    return v


def rows(frame: pd.DataFrame, columns: list[str], digits: int = 6) -> Counter:
    out = Counter()
    for rec in frame[columns].itertuples(index=False, name=None):
        out[tuple(_cell(v, digits) for v in rec)] += 1
    return out


def diff(got: pd.DataFrame, want: pd.DataFrame, digits: int = 6) -> tuple[Counter, Counter]:
    """(rows only in got, rows only in want), comparing on want's columns."""
    cols = list(want.columns)
    g, w = rows(got, cols, digits), rows(want, cols, digits)
    return g - w, w - g
