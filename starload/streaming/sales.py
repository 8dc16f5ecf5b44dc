"""Keeping the sales fact current from the sales feed read as a stream.

Every micro-batch appends its distinct lines to a table, and nothing is ever
rewritten.  The fact is resolved when it is read: a line has the values of its
latest snapshot, where a snapshot with an over-long text counts for nothing and
a line with differing rows in one snapshot keeps what it had before.  Since all
rows of a snapshot are judged together, it does not matter how they were
ordered or cut into batches.

A batch is written to a folder named after its id, so one that is replayed
after a restart replaces itself: nothing is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import text_too_long
from starload.operators.conform import sales_work_casts
from starload.session import new_run_dir
from starload.sources.tables import read_or_empty

PAIR = ["TXN_ID", "ITEM_ID"]
VALUES = ["TXN_DT", "BUSINESS_DT", "LOC_ID", "TXN_TYP", "SALES_AMOUNT", "SALES_QUANTITY", "SALES_COST", "SALES_DISCOUNT"]
LINES_DDL = (
    "TXN_ID bigint, ITEM_ID bigint, TXN_DT timestamp_ntz, BUSINESS_DT timestamp_ntz, LOC_ID bigint, TXN_TYP string, "
    "SALES_AMOUNT double, SALES_QUANTITY double, SALES_COST double, SALES_DISCOUNT double, SNAP_DT date"
)


def received_lines(batch: DataFrame) -> DataFrame:
    """The distinct lines of a batch, cast as the batch fact casts them."""
    return sales_work_casts(batch).select(*PAIR, *VALUES, "SNAP_DT").distinct()


def _judged(lines: DataFrame) -> DataFrame:
    """One row per line and accepted snapshot: its smallest and largest
    values, which differ when the snapshot contradicts itself."""
    # One row per rejected day, so the broadcast is bounded by the calendar.
    rejected = lines.where(text_too_long(F.col("TXN_TYP"), 5)).select("SNAP_DT").distinct()
    known = lines.where(F.col("TXN_ID").isNotNull() & F.col("ITEM_ID").isNotNull())
    values = F.struct(*VALUES)
    return (
        known.join(F.broadcast(rejected), "SNAP_DT", "left_anti")
        .groupBy(*PAIR, "SNAP_DT")
        .agg(F.min(values).alias("low"), F.max(values).alias("high"))
    )


def current_fact(lines: DataFrame) -> DataFrame:
    """The fact after all ``lines`` received so far."""
    latest = _judged(lines).where("low = high").groupBy(*PAIR).agg(F.max_by("low", "SNAP_DT").alias("v"))
    return latest.select(
        *PAIR, "v.TXN_DT", "v.BUSINESS_DT", F.col("v.TXN_DT").alias("DAY_KEY"), *[f"v.{c}" for c in VALUES if c not in ("TXN_DT", "BUSINESS_DT")]
    )


def conflicting_lines(lines: DataFrame) -> DataFrame:
    """The received lines that contradict another one of their snapshot."""
    return lines.join(_judged(lines).where("low != high").select(*PAIR, "SNAP_DT"), [*PAIR, "SNAP_DT"], "left_semi")


class SalesUpsert:
    """foreachBatch sink that appends lines to a table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/lines"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        received_lines(batch).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def lines(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, LINES_DDL).select(*PAIR, *VALUES, "SNAP_DT")

    def current(self) -> DataFrame:
        return current_fact(self.lines())

    def quarantined(self) -> DataFrame:
        return conflicting_lines(self.lines())


def run_sales_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Drain a sales stream into the table under ``root`` (which also holds
    the checkpoint) and return the current fact."""
    sink = SalesUpsert(spark, root)
    q = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return sink.current()


def sales_stream_upsert(spark, source_dir):
    """The sales feed table read as a file stream and upserted into the fact."""
    path = source_dir.rstrip("/")
    schema = spark.read.parquet(f"{path}/v_sales_txn_day.parquet").schema
    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", "v_sales_txn_day.parquet")
        .option("maxFilesPerTrigger", 1)
        .parquet(path)
    )
    return run_sales_stream(spark, stream, new_run_dir(spark, "sales-stream"))
