"""The corrected fact load moves the lines it has to, and no others."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from test_repairs import _feeds

from starload.operators.fact import fact_changes
from starload.plans import jobs
from starload.plans.retail import DWH_LOCATION_LU, DWH_SALES_TXN_MASTER as FACT
from starload.session import empty_frame
from starload.sources.versions import CHANGE, current_rows, write_changes

DAY = dt.datetime(2025, 6, 1)


@pytest.fixture
def large_tables(spark):
    """Has the optimizer take every table for too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _lines(spark, *lines):
    """Sales lines made up for the test: (transaction, item, amount)."""
    ddl = ", ".join(f"{c} {t}" for c, t in FACT.data)
    return spark.createDataFrame([(DAY, DAY, t, i, 1, "S", amount, 1.0, 1.0, None) for t, i, amount in lines], ddl)


def test_lines_stay_in_place_where_few_change(spark, tmp_path, capsys, large_tables):
    ddl, key = FACT.schema_ddl(), F.col("TXN_LINE_ITEM_KEY")
    locations = empty_frame(spark, DWH_LOCATION_LU.schema_ddl())
    first, _ = fact_changes(empty_frame(spark, ddl), _lines(spark, (5, 1, 1.0), (5, 2, 1.0), (9, 1, 1.0)), locations)
    state = write_changes(spark, first, "", f"{tmp_path}/1", ddl, key)
    # A repeat, a correction, a new line of a known transaction, two new ones, and a conflict.
    source = _lines(spark, (5, 1, 1.0), (5, 2, 7.0), (9, 3, 1.0), (7, 1, 1.0), (7, 1, 1.0), (6, 4, None), (8, 1, 1.0), (8, 1, 2.0))
    changes, refused = fact_changes(current_rows(spark, state, ddl, key), source, locations)
    assert sorted(r.SALES_AMOUNT for r in refused.collect()) == [1.0, 2.0]
    found = {(r.TXN_ID, r.ITEM_ID): (r[CHANGE], r.TXN_KEY, r.TXN_LINE_ITEM_KEY) for r in changes.collect()}
    assert found == {(5, 2): ("U", 1, 2), (6, 4): ("I", 3, 4), (7, 1): ("I", 4, 5), (9, 3): ("I", 2, 6)}

    state = write_changes(spark, changes, state, f"{tmp_path}/2", ddl, key)
    table = current_rows(spark, state, ddl, key)
    assert {(r.TXN_ID, r.ITEM_ID): r.SALES_AMOUNT for r in table.collect()}[5, 2] == 7.0
    capsys.readouterr()
    for df in (table, changes):
        df.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out


def test_whole_lines_are_moved_once(spark, capsys):
    tables = empty_frame(spark, FACT.schema_ddl()), _lines(spark, (5, 1, 1.0), (5, 2, 1.0)), empty_frame(spark, DWH_LOCATION_LU.schema_ddl())
    changes, _ = fact_changes(*tables)
    capsys.readouterr()
    changes.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert moved and not [m for m in moved if "_line" in m or "SALES_AMOUNT" in m]


def test_restatement_does_not_join_whole_facts(spark, tmp_path, capsys, large_tables):
    _feeds(spark, tmp_path, [(1, 1, 1, 7, "S", 1.0), (1, 1, 2, 7, "S", 1.0), (2, 1, 2, 7, "S", 5.0), (2, 3, 1, 7, "S", 2.0)], [(1, 7)])
    report = jobs.sales_restatement(spark, str(tmp_path))
    found = sorted((r.SNAP_DT.day, r.N_LINES, r.AMOUNT, r.N_NEW, r.N_CORRECTED) for r in report.collect())
    assert found == [(1, 2, 2.0, 2, 0), (2, 3, 8.0, 1, 1)]
    capsys.readouterr()
    report.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
