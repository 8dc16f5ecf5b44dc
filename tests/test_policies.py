"""Legacy behaviour and its corrections on small built tables."""

import datetime as dt

import pytest

from starload.operators.merge import EmptySnapshot, empty_table, merge_snapshot, put_over, soft_close, sync_safe
from starload.plans import retail
from starload.spec import Policy

CH = retail.DWH_CHANNEL_LU
DL = retail.DWH_DISTRICT_LOC_LU
D1, D2, D3 = dt.date(2024, 4, 1), dt.date(2024, 4, 2), dt.date(2024, 4, 3)


def src(spark, rows, ddl="CHANNEL_ID long, CHANNEL_DESC string"):
    return spark.createDataFrame(rows, ddl)


def legacy(spark, steps, spec=CH, ddl="CHANNEL_ID long, CHANNEL_DESC string"):
    state = empty_table(spark, spec)
    for d, rows in steps:
        res = merge_snapshot(state, src(spark, rows, ddl), spec, d)
        if res.aborted:
            return None
        state = spark.createDataFrame(res.table.collect(), spec.schema_ddl())
    return state


def safe(spark, steps, spec=CH):
    state = empty_table(spark, spec)
    for d, rows in steps:
        state, _ = sync_safe(state, src(spark, rows), spec, d, ["CHANNEL_ID"], ["CHANNEL_ID"], Policy.safe())
        state = spark.createDataFrame(state.collect(), spec.schema_ddl())
    return state


def by_id(df):
    return {r.CHANNEL_ID: r for r in df.collect()}


FIRST = [(40, "Online"), (41, "Store")]


def test_first_load_keys(spark):
    rows = by_id(legacy(spark, [(D1, FIRST)]))
    assert (rows[40].CHANNEL_KEY, rows[41].CHANNEL_KEY) == (42, 43)
    assert rows[40].REC_END_TS == dt.datetime(2199, 12, 31, 23, 59, 59, 999999)


def test_change_to_null(spark):
    steps = [(D1, FIRST), (D2, [(40, None), (41, "Store")])]
    assert by_id(legacy(spark, steps))[40].CHANNEL_DESC == "Online"
    assert by_id(safe(spark, steps))[40].CHANNEL_DESC is None


def test_key_reuse_and_stable_keys(spark):
    steps = [(D1, FIRST), (D2, FIRST + [(39, "Phone")])]
    assert by_id(legacy(spark, steps))[39].CHANNEL_KEY == 42
    assert by_id(safe(spark, [(D1, FIRST)]))[41].CHANNEL_KEY == 2
    assert by_id(safe(spark, steps))[39].CHANNEL_KEY == 3


def test_leave_and_return(spark):
    steps = [(D1, FIRST), (D2, [(40, "Online")]), (D3, FIRST)]
    back = by_id(legacy(spark, steps))[41]
    assert back.REC_CLOSE_FLG is True
    again = by_id(safe(spark, steps))[41]
    assert again.REC_CLOSE_FLG is False and again.REC_START_TS == dt.datetime(2024, 4, 3)


def test_null_id_blocks_closing(spark):
    rows = legacy(spark, [(D1, FIRST), (D2, [(40, "Online"), (None, "Ghost")])]).collect()
    assert not any(r.REC_CLOSE_FLG for r in rows)
    assert len([r for r in rows if r.CHANNEL_ID is None]) == 1


def test_absent_twice(spark):
    steps = [(D1, FIRST), (D2, [(40, "Online")]), (D3, [(40, "Online")])]
    assert by_id(legacy(spark, steps))[41].REC_END_TS == dt.datetime(2024, 4, 3)
    assert by_id(safe(spark, steps))[41].REC_END_TS == dt.datetime(2024, 4, 2)


def test_empty_snapshot(spark):
    state = legacy(spark, [(D1, FIRST)])
    closed = soft_close(state, src(spark, []), CH, D2).collect()
    assert all(r.REC_CLOSE_FLG for r in closed)
    with pytest.raises(EmptySnapshot):
        sync_safe(state, src(spark, []), CH, D2, ["CHANNEL_ID"], ["CHANNEL_ID"], Policy.safe())


def test_bridge_swap_and_abort(spark):
    ddl = "LOC_ID long, DISTRICT_ID long"
    two = [(1, 1001), (6, 1001)]
    first = legacy(spark, [(D1, two)], DL, ddl).collect()
    assert sorted((r.DISTRICT_LOC_KEY, r.LOC_ID) for r in first) == [(1002, 1), (1002, 6)]
    swapped = legacy(spark, [(D1, two), (D2, two)], DL, ddl).collect()
    # each row took the other location's id and was restamped
    assert sorted((r.LOC_ID, r.REC_START_TS) for r in swapped) == [(1, dt.datetime(2024, 4, 2)), (6, dt.datetime(2024, 4, 2))]
    three = [(1, 1001), (2, 1001), (3, 1001)]
    assert legacy(spark, [(D1, three), (D2, three)], DL, ddl) is None


def test_concat_false_match(spark):
    fact = retail.DWH_SALES_TXN_MASTER
    ddl = fact.schema_ddl()
    t = dt.datetime(2024, 4, 1)
    base = [(t, t, t, 123451, 1, 123, 1, 1, 1, "R", 100.0, 1.0, 80.0, 0.0)]
    target = spark.createDataFrame(base, ddl)
    cols = ", ".join(f"{c} {tp}" for c, tp in fact.data)
    line = spark.createDataFrame([(t, t, 12345, 1123, 1, "S", 5.0, 1.0, 1.0, 0.0)], cols)
    out = merge_snapshot(target, line, fact, D2).table.collect()
    assert len(out) == 1 and out[0].TXN_ID == 123451 and out[0].SALES_AMOUNT == 5.0


def test_changed_ids_replace_all_their_older_rows(spark):
    table = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "REGION_ID bigint, REGION_DESC string")
    changes = spark.createDataFrame([(1, "x", "U"), (1, "b", "U"), (3, "n", "I"), (None, "m", "I")], "REGION_ID bigint, REGION_DESC string, CHANGE_TYPE string")
    rows = put_over(table, changes, retail.DWH_REGION_LU).collect()
    assert sorted(r["REGION_DESC"] for r in rows) == ["b", "c", "d", "m", "n", "x"]
