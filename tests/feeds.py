"""Feed rows per snapshot, built with pandas straight from the tables, for
the row-by-row models."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pyarrow.parquet as pq

from brute import as_rows, isnull


def read(source_dir: str, table: str) -> pd.DataFrame:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pandas()


def snapshots(df: pd.DataFrame, names: list[str]):
    """[(date, rows)] in date order, feed columns renamed by position."""
    out = []
    for d in sorted(df.SNAP_DT.unique()):
        snap = df[df.SNAP_DT == d].drop(columns="SNAP_DT")
        snap.columns = names
        out.append((d, as_rows(snap)))
    return out


def too_long(rows, limits: dict[str, int]) -> bool:
    return any(not isnull(r[c]) and len(r[c]) > n for r in rows for c, n in limits.items())


def midnight(v):
    return None if v is None else dt.datetime.combine(v.date(), dt.time())


def half_away(q):
    if q is None:
        return None
    return float(math.floor(abs(q) + 0.5) * (1 if q >= 0 else -1))


def sales_work_rows(rows):
    for r in rows:
        r["TXN_DT"] = midnight(r["TXN_DT"])
        r["BUSINESS_DT"] = midnight(r["BUSINESS_DT"])
        r["SALES_QUANTITY"] = half_away(r["SALES_QUANTITY"])
    return rows


def as_of(d):
    return dt.datetime.combine(d, dt.time())
