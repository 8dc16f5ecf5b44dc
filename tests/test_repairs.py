"""Late location keys and late snapshots end as if they had come in time."""

import datetime as dt

from pyspark.sql import functions as F

from starload.plans import jobs, repairs
from starload.plans.retail import DWH_SALES_TXN_MASTER as FACT

KEYS = ["TXN_KEY", "TXN_LINE_ITEM_KEY", "LOC_KEY"]
SALES_DDL = (
    "TXN_DT timestamp, BUSINESS_DT timestamp, TXN_ID bigint, ITEM_ID bigint, LOC_ID bigint, TXN_TYP string, "
    "SALES_AMOUNT double, SALES_QUANTITY double, SALES_COST double, SALES_DISCOUNT double, SNAP_DT date"
)
LOC_DDL = "LOC_ID bigint, LOC_NAME string, LOC_DESC string, LOC_IS_ACTIVE_FLG boolean, LOC_START_DATE timestamp, LOC_IS_OPEN boolean, SNAP_DT date"


def _feeds(spark, folder, lines, locations):
    """Feeds made up for the test: (day, txn, item, location, type, amount) and (day, location)."""
    at = dt.datetime(2025, 6, 1, 12)
    sales = [(at, at, t, i, loc, typ, amount, 1.0, 1.0, None, dt.date(2025, 6, day)) for day, t, i, loc, typ, amount in lines]
    spark.createDataFrame(sales, SALES_DDL).write.parquet(f"{folder}/v_sales_txn_day.parquet")
    rows = [(i, "n", "d", True, None, None, dt.date(2025, 6, day)) for day, i in locations]
    spark.createDataFrame(rows, LOC_DDL).write.parquet(f"{folder}/v_location_tr.parquet")


def test_late_location_keys(spark, tmp_path):
    lines = [(1, 1, 1, 7, "S", 1.0), (1, 1, 2, 8, "S", 1.0), (1, 2, 1, None, "S", 1.0), (1, 2, 2, 9, "S", 1.0)]
    _feeds(spark, tmp_path, lines, [(1, 7), (2, 7), (2, 8), (3, 7)])  # 8 comes late and closes; 9 never comes
    rows = repairs.late_location_keys(spark, str(tmp_path)).collect()
    key = jobs.dimension_sync_safe(spark, str(tmp_path)).where("LOC_ID = 8").collect()[0]["LOC_KEY"]
    assert [tuple(r) for r in rows] == [(1, 2, 8, key)]


def test_filled_keys_are_stored_once(spark, tmp_path):
    _feeds(spark, tmp_path / "feeds", [(1, 1, 1, 7, "S", 1.0), (1, 1, 2, 8, "S", 2.0)], [(1, 7), (2, 7), (2, 8)])
    src = str(tmp_path / "feeds")
    states, locations = jobs.location_states_safe(spark, src)
    state, _ = repairs.store_fact_safe(spark, repairs.read_table(spark, src, "v_sales_txn_day"), states, str(tmp_path / "fact"))
    filled = repairs.fill_location_keys(spark, state, locations, str(tmp_path / "filled"))
    before, after = (repairs.table_state(spark, s, FACT, repairs.SAFE) for s in (state, filled))
    assert after.where("LOC_KEY IS NULL").count() == 0 < before.where("LOC_KEY IS NULL").count()
    assert sorted(map(str, after.drop("LOC_KEY").collect())) == sorted(map(str, before.drop("LOC_KEY").collect()))
    assert repairs.late_keys(after, locations).count() == 0


def test_backfill_keeps_newer_corrections(spark, tmp_path):
    lines = [(1, 1, 1, 7, "S", 1.0), (1, 1, 2, 7, "S", 1.0), (1, 1, 3, 7, "S", 1.0)]
    lines += [(2, 9, 9, 7, "TOOLONG", 9.0)]  # rejects day 2
    lines += [(2, 1, 1, 7, "S", 2.0), (2, 1, 2, 7, "S", 2.0), (2, 1, 3, 7, "S", 2.0), (2, 5, 1, 7, "S", 2.0), (2, None, 1, 7, "S", 2.0)]
    lines += [(3, 1, 1, 7, "S", 3.0), (3, 1, 3, 7, "S", 3.0), (3, 1, 3, 7, "S", 4.0)]  # item 3 conflicts on day 3
    _feeds(spark, tmp_path, lines, [(1, 7)])
    got = {(r["TXN_ID"], r["ITEM_ID"]): r["SALES_AMOUNT"] for r in repairs.sales_backfill(spark, str(tmp_path)).collect()}
    assert got == {(1, 1): 3.0, (1, 2): 2.0, (1, 3): 2.0, (5, 1): 2.0}


def test_backfill_equals_loads_in_time(spark, data_root, tmp_path):
    src = f"{data_root}/odd"
    late = repairs.sales_backfill(spark, src)
    sales = spark.read.parquet(f"{src}/v_sales_txn_day.parquet")
    short = F.coalesce(F.char_length("TXN_TYP") <= 5, F.lit(True))
    assert sales.where(~short).count() > 0
    sales.where(short).write.parquet(f"{tmp_path}/v_sales_txn_day.parquet")
    spark.read.parquet(f"{src}/v_location_tr.parquet").write.parquet(f"{tmp_path}/v_location_tr.parquet")
    in_time = jobs.fact_upsert_safe(spark, str(tmp_path))
    assert sorted(map(str, late.drop(*KEYS).collect())) == sorted(map(str, in_time.drop(*KEYS).collect()))
    assert late.select("TXN_LINE_ITEM_KEY").distinct().count() == late.count()
    before = jobs.fact_upsert_safe(spark, src).select("TXN_ID", "ITEM_ID", "TXN_KEY", "TXN_LINE_ITEM_KEY")
    assert before.exceptAll(late.select(*before.columns)).count() == 0
