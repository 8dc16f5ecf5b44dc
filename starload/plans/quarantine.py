"""Source rows that the corrected loads set aside, for repair at the source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import row_json, text_too_long
from starload.operators.conform import sales_work_casts
from starload.plans.profiling import DEFAULT_TEXT_LIMIT, FEED_IDS, TEXT_LIMITS
from starload.session import new_run_dir
from starload.sources.tables import read_table

#: The group id that, with LOC_ID, identifies a row of a location-group feed.
GROUP_IDS = {
    "v_area_tr": "AREA_ID",
    "v_org_loc": "ORG_ID",
    "v_region_loc": "REGION_ID",
    "v_district_loc": "DISTRICT_ID",
    "v_channel_loc": "CHANNEL_ID",
}


def quarantined_rows(feed: DataFrame, keys: list[str], compared: DataFrame | None = None) -> DataFrame:
    """The rows of a feed (every snapshot, exact repeats each) that a load
    refuses, with ``REASON``.

    A snapshot with an over-long text is refused whole, and only its over-long
    rows are listed.  In others, rows with a NULL key and all rows of a key
    whose rows differ are listed.  ``compared`` is the feed, plus a column
    ``_row`` with the row as it was received, after the load's casts.
    """
    values = [c for c in feed.columns if c != "SNAP_DT"]
    if compared is None:
        compared = feed.withColumn("_row", F.struct(*values))
    limits = [text_too_long(F.col(c), TEXT_LIMITS.get(c, DEFAULT_TEXT_LIMIT)) for c, t in feed.dtypes if t == "string"]
    too_long = reduce(lambda a, b: a | b, limits, F.lit(False))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    # One row per refused day, so the broadcast is bounded by the calendar.
    refused = compared.where(too_long).select("SNAP_DT").distinct().withColumn("_refused", F.lit(True))
    value = F.struct(*values)
    differing = (
        compared.where(~null_key).groupBy("SNAP_DT", *keys).agg(F.min(value).alias("low"), F.max(value).alias("high")).where("low != high")
    )
    marked = compared.join(F.broadcast(refused), "SNAP_DT", "left").join(
        differing.select("SNAP_DT", *keys, F.lit(True).alias("_differs")), ["SNAP_DT", *keys], "left"
    )
    reason = (
        F.when(too_long, "TEXT_TOO_LONG").when(F.col("_refused"), None).when(null_key, "NULL_KEY").when(F.col("_differs"), "CONFLICT")
    )
    return marked.select("SNAP_DT", reason.alias("REASON"), "_row.*").where("REASON is not null")


def keep(report: DataFrame, path: str) -> None:
    """Write a quarantine report beside those of other days and feeds; the rows
    of a feed's day that is reported again are replaced."""
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("FEED", "SNAP_DT").parquet(path)


def quarantine_report(spark, source_dir, path: str | None = None):
    """Which source rows did the corrected loads refuse, and why?

    The report is kept at ``path`` (by default a new folder under the
    checkpoint folder) and returned as read from there.
    """
    parts = []
    for name, ids in FEED_IDS.items():
        feed = read_table(spark, source_dir, name)
        values = [c for c in feed.columns if c != "SNAP_DT"]
        received = sales_work_casts(feed.withColumn("_row", F.struct(*values))) if name == "v_sales_txn_day" else None
        keys = ["LOC_ID", GROUP_IDS[name]] if name in GROUP_IDS else ids
        rows = quarantined_rows(feed, keys, received).select("SNAP_DT", "REASON", *values)
        parts.append(rows.select(F.lit(name).alias("FEED"), "SNAP_DT", "REASON", row_json(rows.select(*values)).alias("ROW_JSON")))
    path = path or new_run_dir(spark, "quarantine")
    keep(reduce(DataFrame.unionByName, parts), path)
    return spark.read.schema("REASON string, ROW_JSON string, FEED string, SNAP_DT date").parquet(path).select("FEED", "SNAP_DT", "REASON", "ROW_JSON")
