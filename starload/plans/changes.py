"""What each daily run did to the warehouse, row by row and in numbers.

Corrected loads store only the rows that they insert, change or close.  Those
folders are the change log, which copies of the tables elsewhere can follow
without reading whole tables, and its counts account for every feed row.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import row_json
from starload.operators.conform import cast_to, conform, sales_work_casts, too_long_any
from starload.operators.fact import PAIR
from starload.plans import retail
from starload.plans.replay import SNAP, Progress
from starload.plans.warehouse import refresh, safe_spec
from starload.session import broadcast_if_few, empty_frame, materialize, new_run_dir
from starload.sources.tables import read_table
from starload.sources.versions import CHANGE, folders_of, read_changes
from starload.spec import Policy, TableSpec


def row_key(spec: TableSpec) -> str:
    """The surrogate key that names a row of the table for good."""
    return spec.keys[0].name if spec.audit else "TXN_LINE_ITEM_KEY"


def change_folders(spark: SparkSession, run_dir: str, spec: TableSpec) -> dict[_dt.date, str]:
    """Where each load that changed the table stored its changes."""
    found = {}
    for d, state in Progress(spark, f"{run_dir}/tables", spec.name).states().items():
        own = f"{run_dir}/tables/{spec.name}/snap={d.isoformat()}"
        if folders_of(state)[-1:] in ([own], [f"{own}-whole"]):
            found[d] = own
    return found


def change_log(spark: SparkSession, run_dir: str) -> DataFrame:
    """Every row that a load of the warehouse at ``run_dir`` inserted (I),
    changed or reopened (U), or closed (C), as it was after that load.

    ``run_dir`` is a warehouse under the corrected policy.  A further daily run
    adds its changes and leaves those of earlier days as they are.
    """
    parts = [empty_frame(spark, "TABLE_NAME string, SNAP_DT date, ROW_KEY bigint, CHANGE_TYPE string, ROW_JSON string")]
    for _, spec in retail.LOADS.values():
        for d, folder in change_folders(spark, run_dir, spec).items():
            rows = read_changes(spark, folder, spec.schema_ddl())
            parts.append(
                rows.select(
                    F.lit(spec.name).alias("TABLE_NAME"), F.lit(d).alias(SNAP), F.col(row_key(spec)).alias("ROW_KEY"), CHANGE,
                    row_json(rows.select(*spec.layout)).alias("ROW_JSON"),
                )
            )
    return reduce(DataFrame.union, parts)


def source_accounts(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Per snapshot of a feed: its rows, how many of them have a NULL or
    conflicting key, how many repeat another one, and how many keys are left.

    Rows are counted by their keys alone.  Only those whose key comes again in
    the snapshot are compared."""
    feed, spec = retail.LOADS[name]
    keys = [SNAP, *(PAIR if name == "sales" else safe_spec(name)[1])]
    table = read_table(spark, source_dir, feed.name)
    table = conform(table.select(*[c for c in table.columns if c != SNAP], SNAP), [*feed.names, SNAP])
    typed = cast_to(table, feed, carry=(SNAP,)).withColumn("_long", too_long_any(feed))
    rows = conform(typed, [SNAP, *spec.data_names, "_long"])
    rows = sales_work_casts(rows) if name == "sales" else rows
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.max("_long").alias("long"))
    per_key = materialize(per_key.withColumn("no_key", no_key), new_run_dir(spark, "feed-keys"))

    again = broadcast_if_few(per_key.where("n > 1 AND NOT no_key").select(*keys))
    row = F.struct(*spec.data_names)
    differ = rows.join(again, keys, "left_semi").groupBy(*keys).agg(F.count("*").alias("n"), (F.min(row) != F.max(row)).alias("differ")).where("differ")
    conflicts = differ.groupBy(SNAP).agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_conflicts"))
    totals = per_key.groupBy(SNAP).agg(
        (~F.max("long")).alias("ACCEPTED"),
        F.sum("n").alias("N_SOURCE"),
        F.sum(F.when(F.col("no_key"), F.col("n")).otherwise(0)).alias("n_no_key"),
        F.count_if(~F.col("no_key")).alias("n_all_keys"),
    )
    refused = F.col("n_no_key") + F.coalesce("n_rows", F.lit(0))
    left = F.col("n_all_keys") - F.coalesce("n_conflicts", F.lit(0))
    return totals.join(F.broadcast(conflicts), SNAP, "left").select(
        SNAP,
        "ACCEPTED",
        "N_SOURCE",
        refused.alias("N_QUARANTINED"),
        (F.col("N_SOURCE") - refused - left).alias("N_REPEATS"),
        left.alias("n_keys"),
    )


def reconciliation(spark: SparkSession, source_dir: str, run_dir: str) -> DataFrame:
    """What became of every feed row: one row per table and snapshot.

    In an accepted snapshot, N_SOURCE is the sum of N_QUARANTINED, N_REPEATS,
    N_INSERTED, N_UPDATED and N_UNCHANGED.  A rejected one has only N_SOURCE.
    """
    parts = []
    for name, (_, spec) in retail.LOADS.items():
        days = [
            read_changes(spark, folder, spec.schema_ddl()).select(F.lit(d).alias(SNAP), CHANGE)
            for d, folder in change_folders(spark, run_dir, spec).items()
        ]
        changes = reduce(DataFrame.union, [empty_frame(spark, f"{SNAP} date, {CHANGE} string"), *days])
        done = changes.groupBy(SNAP).agg(*[F.count_if(F.col(CHANGE) == t).alias(t) for t in "IUC"])
        counts = source_accounts(spark, source_dir, name).join(done, SNAP, "left")

        def if_accepted(c):
            return F.when(F.col("ACCEPTED"), F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint")

        i, u, c = (F.coalesce(F.col(t), F.lit(0)) for t in "IUC")
        parts.append(
            counts.select(
                F.lit(spec.name).alias("TABLE_NAME"), SNAP, "ACCEPTED", "N_SOURCE",
                if_accepted(F.col("N_QUARANTINED")).alias("N_QUARANTINED"),
                if_accepted(F.col("N_REPEATS")).alias("N_REPEATS"),
                if_accepted(i).alias("N_INSERTED"),
                if_accepted(u).alias("N_UPDATED"),
                if_accepted(F.col("n_keys") - i - u).alias("N_UNCHANGED"),
                if_accepted(c).alias("N_CLOSED"),
            )
        )
    return reduce(DataFrame.union, parts)


def warehouse_change_log(spark, source_dir):
    """What did each daily run change in the ten tables?"""
    run_dir = new_run_dir(spark, "warehouse-changes")
    refresh(spark, source_dir, run_dir, Policy.safe())
    return change_log(spark, run_dir)


def load_reconciliation(spark, source_dir):
    """What became of every feed row of the daily runs?"""
    run_dir = new_run_dir(spark, "warehouse-accounts")
    refresh(spark, source_dir, run_dir, Policy.safe())
    return reconciliation(spark, source_dir, run_dir)
