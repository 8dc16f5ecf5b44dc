"""The sales line fact under the corrected policy.

Lines match on the (TXN_ID, ITEM_ID) pair itself, not on the two ids
written as text and concatenated, so (12, 345) and (123, 45) stay apart.
Location keys are looked up in the location dimension instead of being
derived from the batch, a transaction keeps the key its earlier lines got,
every line gets its own line key, and an update recomputes the day and
location keys.  Lines never close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import changed, day_key
from starload.operators.keys import BUCKET, by_pair, rank_pairs
from starload.plans.retail import DWH_SALES_TXN_MASTER, SALES_TRACKED
from starload.session import broadcast_if_few, materialize, new_run_dir
from starload.sources.versions import CHANGE

PAIR = ["TXN_ID", "ITEM_ID"]


def _lookup_loc_key(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach LOC_KEY from the dimension (NULL for a NULL or unknown id).

    The dimension has one row per LOC_ID, so this is a many-to-one join; lines
    are moved for it only if the dimension is too large to broadcast.
    """
    dim = broadcast_if_few(locations.select(F.col("LOC_ID").alias("_d_loc"), F.col("LOC_KEY").alias("_d_key")))
    j = lines.join(dim, lines["LOC_ID"] == dim["_d_loc"], "left")
    return j.withColumn("LOC_KEY", F.col("_d_key")).drop("_d_loc", "_d_key")


def fact_changes(target: DataFrame, source: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One corrected fact load.  Returns (changed and new lines with their
    ``CHANGE_TYPE``, quarantined lines).

    Most lines belong to new transactions.  The fact is first asked for the
    snapshot's transactions that it knows, by their ids alone.  Their stored
    lines then join those of the snapshot on the one way that whole lines take:
    into parts of the order by pair.  There, repeats and conflicts are found,
    stored lines are met and new ones numbered.
    """
    layout, keys = list(DWH_SALES_TXN_MASTER.layout), ["TXN_KEY", "TXN_LINE_ITEM_KEY"]
    spark = target.sparkSession
    tops = target.agg(*[F.coalesce(F.max(k), F.lit(0)).alias(k) for k in keys]).collect()[0]
    known = target.groupBy("TXN_ID").agg(F.min("TXN_KEY").alias("_known")).join(source.select("TXN_ID").distinct(), "TXN_ID", "left_semi")
    known = broadcast_if_few(materialize(known, new_run_dir(spark, "known-transactions")))

    no_keys = [F.lit(None).cast("bigint").alias(k) for k in keys]
    lines = source.dropna(subset=PAIR).join(known, "TXN_ID", "left").select(*PAIR, *SALES_TRACKED, "_known", *no_keys)
    stored = target.join(known, "TXN_ID").select(*lines.columns)
    is_stored, values = F.col("TXN_LINE_ITEM_KEY").isNotNull(), F.struct(*SALES_TRACKED)
    met = (
        by_pair(lines.unionByName(stored), *PAIR, source.select(*PAIR))
        .groupBy(BUCKET, *PAIR)
        .agg(
            F.min(F.when(~is_stored, values)).alias("_line"),
            F.max(F.when(~is_stored, values)).alias("_high"),
            F.max(F.when(is_stored, F.struct(*keys, *SALES_TRACKED))).alias("_old"),
            F.max("_known").alias("_known"),
        )
        .where("_line IS NOT NULL")
        .withColumn("_clear", F.col("_line") == F.col("_high"))
        .drop("_high")
    )
    is_new = F.col("_clear") & F.col("_old").isNull()
    met = rank_pairs(met, *PAIR, F.col("_known").isNull(), "_nth", "_nth_txn", is_new, new_run_dir(spark, "sales-lines"))

    conflicts = broadcast_if_few(met.where("NOT _clear").select(*PAIR))
    no_pair = F.col("TXN_ID").isNull() | F.col("ITEM_ID").isNull()
    quarantined = source.where(no_pair).unionByName(source.join(conflicts, PAIR, "left_semi").select(*source.columns)).distinct()

    moved = changed({c: F.col("_old")[c] for c in SALES_TRACKED}, {c: F.col("_line")[c] for c in SALES_TRACKED}, null_safe=True)
    changes = met.where(is_new | (F.col("_clear") & moved)).select(
        *PAIR,
        "_line.*",
        F.coalesce("_old.TXN_KEY", "_known", F.lit(int(tops["TXN_KEY"])) + F.col("_nth_txn")).cast("bigint").alias("TXN_KEY"),
        F.coalesce("_old.TXN_LINE_ITEM_KEY", F.lit(int(tops["TXN_LINE_ITEM_KEY"])) + F.col("_nth")).cast("bigint").alias("TXN_LINE_ITEM_KEY"),
        F.when(is_new, "I").otherwise("U").alias(CHANGE),
    )
    # Day and location keys follow from the line itself.
    return _lookup_loc_key(changes.withColumn("DAY_KEY", day_key(F.col("TXN_DT"))), locations).select(*layout, CHANGE), quarantined


def upsert_fact_safe(target: DataFrame, source: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next fact, quarantined lines) of the corrected load."""
    changes, quarantined = fact_changes(target, source, locations)
    old = target.join(changes.where(f"{CHANGE} = 'U'").select("TXN_LINE_ITEM_KEY"), "TXN_LINE_ITEM_KEY", "left_anti")
    return old.unionByName(changes.drop(CHANGE)), quarantined
