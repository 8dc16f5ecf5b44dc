"""Versions of locations, restated sales and the corrected hierarchy."""

import datetime as dt

from pyspark.sql import functions as F

from starload.plans import jobs
from starload.sources.tables import read_table

ATTRIBUTES = ["LOC_NAME", "LOC_DESC", "LOC_IS_ACTIVE", "LOC_START_DATE", "LOC_IS_OPEN"]


def test_open_versions_are_open_dimension_rows(spark, data_root):
    for folder in ("odd", "sf0.001"):
        history = jobs.location_history(spark, f"{data_root}/{folder}")
        open_rows = jobs.dimension_sync_safe(spark, f"{data_root}/{folder}").where("not REC_CLOSE_FLG")
        running = history.where(F.year("VALID_TO") == 2199).select("LOC_ID", *ATTRIBUTES, "VALID_FROM")
        assert sorted(map(str, running.collect())) == sorted(
            map(str, open_rows.select("LOC_ID", *ATTRIBUTES, F.col("REC_START_TS").alias("VALID_FROM")).collect())
        )


def _feed(spark, folder, rows):
    """A location feed made up for the test: (day, id, description)."""
    ddl = "LOC_ID bigint, LOC_NAME string, LOC_DESC string, LOC_IS_ACTIVE_FLG boolean, LOC_START_DATE timestamp, LOC_IS_OPEN boolean, SNAP_DT date"
    rows = [(i, "n", text, True, None, None, dt.date(2025, 6, day)) for day, i, text in rows]
    spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/v_location_tr.parquet")


def test_versions_begin_and_end(spark, tmp_path):
    always = [(d, 9, "x") for d in range(1, 7)]
    changes = [(1, 1, "a"), (2, 1, None), (3, 1, None), (5, 1, None)]  # changes, leaves, returns, leaves
    unclear = [(1, 2, "a"), (2, 2, "b"), (2, 2, "c"), (3, 2, "a"), (3, 2, "a")]  # day 2 says nothing
    refused = [(6, 3, "y" * 41)]
    _feed(spark, tmp_path, always + changes + unclear + refused)
    rows = jobs.location_history(spark, str(tmp_path)).collect()
    got = sorted((r["LOC_ID"], r["VALID_FROM"].day, r["VALID_TO"].day if r["VALID_TO"].year < 2199 else 0, r["LOC_DESC"] or "") for r in rows)
    assert got == [(1, 1, 2, "a"), (1, 2, 4, ""), (1, 5, 0, ""), (2, 1, 4, "a"), (9, 1, 0, "x")]


def test_restatement_totals(spark, data_root):
    src = f"{data_root}/sf0.001"
    rows = jobs.sales_restatement(spark, src).collect()
    fact = jobs.fact_upsert_safe(spark, src)
    last = max(r["SNAP_DT"] for r in rows)
    assert sum(r["N_NEW"] for r in rows) == fact.count() == sum(r["N_LINES"] for r in rows if r["SNAP_DT"] == last)
    assert sum(r["N_CORRECTED"] for r in rows) > 0
    assert {r["SNAP_DT"] for r in rows} == {r[0] for r in read_table(spark, src, "v_sales_txn_day").select("SNAP_DT").distinct().collect()}


def test_district_moves_arrive(spark, data_root):
    src = f"{data_root}/sf0.001"
    rows = jobs.hierarchy_sync_safe(spark, src).where("LEVEL = 'DISTRICT' and STOCKHOLDING_IND is null").collect()
    feed = jobs.hierarchy_district_feed(spark, src)
    last = feed.agg(F.max("SNAP_DT")).collect()[0][0]
    held = {}
    for r in feed.where(F.col("SNAP_DT") == F.lit(last)).distinct().collect():
        held.setdefault(r["DISTRICT_ID"], []).append((r["CHAIN"], r["AREA"], r["REGION_ID"], r["DISTRICT_DESC"]))
    clear = {k: v[0] for k, v in held.items() if k is not None and len(v) == 1}
    got = {r["NODE_ID"]: (r["CHAIN"], r["AREA"], r["REGION_ID"], r["NODE_DESC"]) for r in rows if r["REC_CLOSE_FLG"] == "N"}
    assert clear and {k: got.get(k) for k in clear} == clear
    assert set(held) - {None} >= set(got)
    keys = [r["NODE_KEY"] for r in rows]
    assert len(keys) == len(set(keys))
