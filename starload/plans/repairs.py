"""Repairs of the stored sales fact after its daily loads.

A repair writes only the lines it changes, as one more load of the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import row_json
from starload.operators.conform import cast_to, conform, sales_work_casts, too_long_any
from starload.operators.fact import PAIR, fact_changes
from starload.operators.merge import accept_snapshot
from starload.plans.jobs import location_states_safe
from starload.plans.replay import Progress, feed_snapshot, keep_refused, snapshot_dates, store_fact_safe, store_load, table_state
from starload.plans.retail import DWH_SALES_TXN_MASTER as FACT
from starload.plans.retail import SALES
from starload.session import broadcast_if_few, materialize, new_run_dir
from starload.sources.tables import read_table
from starload.sources.versions import CHANGE, read_changes
from starload.spec import Policy

SAFE = Policy.safe()


def late_keys(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """The fact lines without a location key whose location the dimension has
    by now, open or closed, with that key filled in."""
    known = locations.select("LOC_ID", F.col("LOC_KEY").alias("_found"))
    lines = fact.where("LOC_KEY IS NULL").join(known, "LOC_ID").where("_found IS NOT NULL")
    return lines.withColumn("LOC_KEY", F.col("_found")).select(*FACT.layout)


def fill_location_keys(spark: SparkSession, state: str, locations: DataFrame, folder: str) -> str:
    """Write the late location keys into the stored fact, at ``folder``;
    returns the table's new state."""
    found = late_keys(table_state(spark, state, FACT, SAFE), locations)
    return store_load(spark, found.withColumn(CHANGE, F.lit("U")), state, folder, FACT, SAFE)


def late_location_keys(spark, source_dir):
    """Which sales lines were loaded before their location reached the
    dimension, and which key do they get?  The keys are written into the fact."""
    states, locations = location_states_safe(spark, source_dir, "loc-for-late-keys")
    run_dir = new_run_dir(spark, "late-keys")
    state, _ = store_fact_safe(spark, read_table(spark, source_dir, SALES.name), states, run_dir)
    fill_location_keys(spark, state, locations, f"{run_dir}/filled")
    return read_changes(spark, f"{run_dir}/filled", FACT.schema_ddl()).select("TXN_ID", "ITEM_ID", "LOC_ID", "LOC_KEY")


def _typed(sales: DataFrame) -> DataFrame:
    """Every snapshot's lines as the load compares them, with SNAP_DT."""
    values = [c for c in sales.columns if c != "SNAP_DT"]
    bound = conform(sales.select("SNAP_DT", *values), ["SNAP_DT", *SALES.names])
    return sales_work_casts(cast_to(bound, SALES, carry=("SNAP_DT",)))


def backfill(spark: SparkSession, sales: DataFrame, days: list[dt.date], state: str, locations: DataFrame, run_dir: str) -> str:
    """Load the rejected snapshots of ``days`` into the stored fact without
    their over-long lines; returns the table's new state.

    Lines that a later loaded snapshot holds are skipped, so newer corrections
    stay.  Refused lines are kept under ``run_dir``, and each finished day is
    marked there: calling again passes over it.
    """
    progress = Progress(spark, run_dir, FACT.name)
    done = progress.states()
    if done:
        state = max(done.items())[1]
    typed = _typed(sales)
    loaded = [d for d in snapshot_dates(sales) if d not in days or d in done]
    for d in sorted(set(days) - set(done)):
        lines = feed_snapshot(typed, d)
        too_long = F.coalesce(too_long_any(SALES), F.lit(False))
        refused_dir = f"{run_dir}/quarantine/snap={d.isoformat()}"
        over = lines.where(too_long)
        over.select(F.lit("TEXT_TOO_LONG").alias("REASON"), row_json(over).alias("ROW_JSON")).write.mode("overwrite").parquet(f"{refused_dir}/text")
        accepted, refused = accept_snapshot(lines.where(~too_long), PAIR, f"{run_dir}/accepted/snap={d.isoformat()}")
        keep_refused(refused, PAIR, f"{refused_dir}/keys")

        # The keys that come again are found by themselves, since they are few
        # as a rule; then only their later lines are compared.
        later = typed.where(F.col("SNAP_DT").isin([x for x in loaded if x > d]))
        again = later.select(*PAIR).join(accepted.select(*PAIR), PAIR, "left_semi").distinct()
        again = broadcast_if_few(materialize(again, f"{run_dir}/again/snap={d.isoformat()}"))
        newer, _ = accept_snapshot(later.join(again, PAIR, "left_semi"), ["SNAP_DT", *PAIR])
        newer = broadcast_if_few(materialize(newer.select(*PAIR).distinct(), f"{run_dir}/newer/snap={d.isoformat()}"))
        due = accepted.join(newer, PAIR, "left_anti").select(*FACT.data_names)
        changes, _ = fact_changes(table_state(spark, state, FACT, SAFE), due, locations)
        state = store_load(spark, changes, state, f"{run_dir}/{FACT.name}/snap={d.isoformat()}", FACT, SAFE)
        progress.write(d, state)
        loaded.append(d)
    return state


def sales_backfill(spark, source_dir):
    """The sales fact after the snapshots that its loads rejected have been
    loaded late, without their over-long lines."""
    states, locations = location_states_safe(spark, source_dir, "loc-for-backfill")
    sales = read_table(spark, source_dir, SALES.name)
    run_dir = new_run_dir(spark, "backfill")
    state, days = store_fact_safe(spark, sales, states, f"{run_dir}/daily")
    return table_state(spark, backfill(spark, sales, days, state, locations, f"{run_dir}/late"), FACT, SAFE)
