"""Comparison helpers shared by the tests."""

from __future__ import annotations

import duckdb

from brute import canon

FEED_TABLES = [
    "v_location_tr", "v_region_tr", "v_district_tr", "v_channel_tr", "v_area_tr", "v_org_loc",
    "v_region_loc", "v_district_loc", "v_channel_loc", "v_sales_txn_day", "v_hier_district", "landing_files",
]


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c.upper() for c in rel.columns]
    rows = [dict(zip(cols, r)) for r in rel.fetchall()]
    return rows, cols


def spark_rows(df):
    pdf = df.toPandas()
    return [dict(r) for r in pdf.to_dict("records")], list(pdf.columns)


def same_rows(a, b, cols):
    return canon(a, cols) == canon(b, cols)


def diff_rows(a, b, cols, n=5):
    ca, cb = canon(a, cols), canon(b, cols)
    sa, sb = set(ca), set(cb)
    return [("left", x) for x in list(sa - sb)[:n]] + [("right", x) for x in list(sb - sa)[:n]]
