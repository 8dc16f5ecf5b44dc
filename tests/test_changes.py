"""The change log and the accounts of a corrected warehouse run."""

import json

import pytest
from pyspark.sql import functions as F

from test_repairs import _feeds

from starload.plans import changes
from starload.plans.quarantine import quarantine_report
from starload.sources.tables import append_rows, ensure_table
from starload.sources.versions import current_rows, folders_of, write_changes


def test_only_keys_that_come_again_are_compared(spark, tmp_path, capsys):
    # A repeat, a conflict, an item without a transaction, and a plain line.
    lines = [(1, 1, 1, 7, "S", 1.0)] * 2 + [(1, 1, 2, 7, "S", 1.0), (1, 1, 2, 7, "S", 2.0), (1, None, 3, 7, "S", 1.0), (1, 4, 4, 7, "S", 1.0)]
    _feeds(spark, tmp_path, lines, [(1, 7)])
    accounts = changes.source_accounts(spark, str(tmp_path), "sales")
    assert [tuple(r)[1:] for r in accounts.collect()] == [(True, 6, 3, 1, 2)]
    capsys.readouterr()
    accounts.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_stored_changes_are_small(spark, tmp_path):
    rows = spark.range(1).selectExpr("id AS K", "'a' AS V", "'I' AS CHANGE_TYPE")
    write_changes(spark, rows, "", f"{tmp_path}/0", "K bigint, V string", F.col("K"))
    assert list((tmp_path / "0").glob("*.zstd.parquet"))


def test_small_change_writes_few_rows_and_whole_table_now_and_then(spark, tmp_path):
    ddl, key = "K bigint, V string", F.col("K")
    rows = spark.range(1_000).select(F.col("id").alias("K"), F.lit("a").alias("V"), F.lit("I").alias("CHANGE_TYPE"))
    state, want = write_changes(spark, rows, "", f"{tmp_path}/0", ddl, key, whole_after=3), {i: "a" for i in range(1_000)}
    for n in range(1, 7):
        some = spark.createDataFrame([(n, f"v{n}", "U"), (n + 1, f"w{n}", "C"), (1_000 + n, "new", "I")], f"{ddl}, CHANGE_TYPE string")
        state = write_changes(spark, some, state, f"{tmp_path}/{n}", ddl, key, whole_after=3)
        want |= {n: f"v{n}", n + 1: f"w{n}", 1_000 + n: "new"}
        assert spark.read.parquet(f"{tmp_path}/{n}").count() == 3
        assert len(folders_of(state)) <= 3
        found = current_rows(spark, state, ddl, key).collect()
        assert dict(map(tuple, found)) == want and len(found) == len(want)


def test_existing_table_is_kept(spark, tmp_path):
    path = f"{tmp_path}/t"
    assert ensure_table(spark, path, "A bigint, B date").dtypes == [("A", "bigint"), ("B", "date")]
    rows = spark.createDataFrame([(1, None), (1, None), (None, None)], "X int, Y date")
    append_rows(rows, path)
    assert ensure_table(spark, path, "A bigint, B date, C string").count() == 3
    with pytest.raises(ValueError):
        append_rows(rows.select("X"), path)
    assert sorted(map(tuple, ensure_table(spark, path, "A bigint").collect()), key=str) == [(1, None), (1, None), (None, None)]
