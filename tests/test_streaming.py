"""The streaming sales upsert against a row-by-row model, across batch
splits and a restart."""

import datetime as dt
from starload.streaming.sales import SalesUpsert, run_sales_stream

COLS = "TXN_DT timestamp_ntz, BUSINESS_DT timestamp_ntz, TXN_ID long, ITEM_ID long, LOC_ID long, TXN_TYP string, " \
       "SALES_AMOUNT double, SALES_QUANTITY double, SALES_COST double, SALES_DISCOUNT double, SNAP_DT date"
T = dt.datetime(2025, 6, 1, 10, 0)
D1, D2, D3 = dt.date(2025, 6, 2), dt.date(2025, 6, 3), dt.date(2025, 6, 4)


def line(txn, item, amount, snap, typ="S", qty=1.0):
    return (T, T, txn, item, 1, typ, amount, qty, 1.0, 0.0, snap)


# made-up sales lines: a correction, a conflict, a rejected day, repeats, NULL ids
ROWS = [
    line(1, 1, 10.0, D1), line(1, 1, 10.0, D1), line(1, 2, 5.0, D1, qty=2.5),
    line(2, 1, 7.0, D1), line(None, 1, 1.0, D1),
    line(1, 1, 11.0, D2), line(2, 1, 8.0, D2), line(2, 1, 9.0, D2), line(3, 1, 4.0, D2),
    line(1, 1, 12.0, D3), line(4, 4, 4.0, D3), line(5, 5, 5.0, D3, typ="REFUND"),
]


def expected():
    # (txn, item) -> amount after the rules: D3 is rejected, (2,1) conflicts on D2
    return {(1, 1): 11.0, (1, 2): 5.0, (2, 1): 7.0, (3, 1): 4.0}


def fold(spark, root, batches):
    sink = SalesUpsert(spark, str(root))
    for i, b in enumerate(batches):
        sink(spark.createDataFrame(b, COLS), i)
    return sink


def amounts(fact):
    return {(r.TXN_ID, r.ITEM_ID): r.SALES_AMOUNT for r in fact.collect()}


def test_fold_any_split(spark, tmp_path):
    by_day = [[r for r in ROWS if r[-1] == d] for d in (D1, D2, D3)]
    for i, batches in enumerate([[ROWS], by_day, [ROWS[i : i + 5] for i in range(0, len(ROWS), 5)]]):
        assert amounts(fold(spark, tmp_path / str(i), batches).current()) == expected()


def test_conflicts_found_across_batches(spark, tmp_path):
    # one line: accepted on day 1, contradicting itself on days 2 and 3
    rows = [line(1, 1, 7.0, D1), line(1, 1, 8.0, D2), line(1, 1, 9.0, D2), line(1, 1, 10.0, D3), line(1, 1, 11.0, D3)]
    for cut in range(1, len(rows)):
        sink = fold(spark, tmp_path / str(cut), [rows[:cut], rows[cut:]])
        assert amounts(sink.current()) == {(1, 1): 7.0}
        assert sorted(r.SALES_AMOUNT for r in sink.quarantined().collect()) == [8.0, 9.0, 10.0, 11.0]


def test_casts_and_replayed_batch(spark, tmp_path):
    sink = fold(spark, tmp_path, [[line(1, 2, 5.0, D1, qty=2.5), line(1, 3, 5.0, D1, qty=-1.5)]])
    sink(spark.createDataFrame([line(1, 2, 5.0, D1, qty=2.5)], COLS), 0)
    (row,) = sink.current().collect()
    assert row.SALES_QUANTITY == 3.0 and row.TXN_DT == row.DAY_KEY == dt.datetime(2025, 6, 1)


def test_stream_restart(spark, tmp_path):
    src = tmp_path / "in"
    spark.createDataFrame([r for r in ROWS if r[-1] == D1], COLS).write.parquet(str(src / "d1"))
    root = str(tmp_path / "run")
    schema = spark.createDataFrame([], COLS).schema

    def stream():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(src))

    first = run_sales_stream(spark, stream(), root)
    assert first.count() == 3
    spark.createDataFrame([r for r in ROWS if r[-1] != D1], COLS).write.parquet(str(src / "d2"))
    again = run_sales_stream(spark, stream(), root)
    got = {(r.TXN_ID, r.ITEM_ID): r.SALES_AMOUNT for r in again.collect()}
    assert got == expected()
