"""Bucketed global ranks equal Spark's unpartitioned window ranks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starload.operators.keys import assign_keys, global_rank, key_base, pair_buckets, rank_pairs
from starload.spec import KeyRule

# ties, NULLs, negatives and a hot value holding a third of the rows
VALUES = [5, 5, None, -1, 3, 3, 3, 10, None, 0, 7, 7, 7, 7, 7, 7, 7, 2, 9, 1, -1]


@pytest.mark.parametrize("buckets", [1, 3, 7])
@pytest.mark.parametrize("dense", [False, True])
def test_rank_matches_window(spark, buckets, dense):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "row long, v long")
    got = global_rank(df, "v", out="r", dense=dense, buckets=buckets)
    fn = F.dense_rank() if dense else F.rank()
    want = df.withColumn("r", fn.over(Window.orderBy(F.col("v").asc_nulls_last())))
    assert sorted(got.select("row", "r").collect()) == sorted(want.select("row", "r").collect())


def test_rank_two_columns(spark):
    rows = [(i, a, b) for i, (a, b) in enumerate([(1, 2), (1, 1), (2, 0), (1, 2), (0, 9), (2, 0), (3, 1)])]
    df = spark.createDataFrame(rows, "row long, a long, b long")
    got = global_rank(df, ["a", "b"], out="r", buckets=3)
    want = df.withColumn("r", F.rank().over(Window.orderBy("a", "b")))
    assert sorted(got.select("row", "r").collect()) == sorted(want.select("row", "r").collect())


def test_rank_empty(spark):
    df = spark.createDataFrame([], "v long")
    assert global_rank(df, "v", out="r", buckets=4).count() == 0


def test_key_base_and_assign(spark):
    df = spark.createDataFrame([(v,) for v in [None, -5, 3, 3, 8]], "LOC_ID long")
    base = df.agg(key_base(F.col("LOC_ID"))).collect()[0][0]
    assert base == 8
    keyed = assign_keys(df, [KeyRule("LOC_KEY", "LOC_ID")], {"LOC_KEY": base}, buckets=2)
    got = sorted((r.LOC_ID if r.LOC_ID is not None else 99, r.LOC_KEY) for r in keyed.collect())
    # ranks: -5 -> 1, 3 -> 2, 3 -> 2, 8 -> 4, NULL last -> 5
    assert got == [(-5, 9), (3, 10), (3, 10), (8, 12), (99, 13)]
    empty = spark.createDataFrame([(None,), (-1,)], "LOC_ID long")
    assert empty.agg(key_base(F.col("LOC_ID"))).collect()[0][0] == 0


def test_group_with_half_of_all_pairs_is_spread_over_buckets(spark):
    pairs = [(7, i) for i in range(500)] + [(i % 40, i) for i in range(450)] + [(7, None), (None, 3), (None, None), (8, -1)]
    df = spark.createDataFrame(pairs * 2, "A long, B long").repartition(5)
    order = [F.col("A").asc_nulls_last(), F.col("B").asc_nulls_last()]
    for dense, window in ((True, F.dense_rank()), (False, F.rank())):
        got = global_rank(df, ["A", "B"], dense=dense, buckets=16)
        assert got.exceptAll(df.withColumn("RNK", window.over(Window.orderBy(*order)).cast("long"))).count() == 0
    keys = df.distinct()
    sizes = keys.groupBy(pair_buckets(keys, "A", "B", 16).alias("b")).count().collect()
    assert max(r["count"] for r in sizes) < 250 and len(sizes) > 10


def test_pairs_and_their_fresh_values_are_ranked_in_one_go(spark):
    # Value 7 fills several buckets; multiples of 5 are known already.
    pairs = [(7, i) for i in range(300)] + [(a, i) for a in range(-3, 40) if a != 7 for i in range(a % 4 + 1)]
    df = spark.createDataFrame(pairs, "A long, B long").repartition(5)
    got = {(r.A, r.B): (r.n, r.v) for r in rank_pairs(df, "A", "B", F.col("A") % 5 != 0, "n", "v").collect()}
    fresh = {a: i + 1 for i, a in enumerate(sorted({a for a, _ in pairs if a % 5}))}
    assert got == {p: (i + 1, fresh.get(p[0])) for i, p in enumerate(sorted(pairs))}
    assert rank_pairs(df.limit(0), "A", "B", F.lit(True), "n", "v").count() == 0


def test_rows_stay_in_place_for_keys_of_few_ids(spark):
    df = spark.range(60).selectExpr("id % 20 AS A", "nullif(id % 7, 0) AS B", "id AS V")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keyed = assign_keys(df, [KeyRule("KA", "A"), KeyRule("KB", "B", dense=True)], {"KA": 100, "KB": 10}, buckets=3)
        assert "SortMergeJoin" not in keyed._jdf.queryExecution().executedPlan().toString()
        rows = keyed.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(rows) == 60
    assert all(r["KA"] == 101 + 3 * r["A"] and r["KB"] == 10 + (r["B"] or 7) for r in rows)
