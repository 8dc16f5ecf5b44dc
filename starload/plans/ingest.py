"""Extraction and ingestion jobs: source view -> headed CSV dump -> landing
path -> typed staging table, bound by position.

Each daily extraction dumps one snapshot, publishes it at the feed's fixed
landing path (replacing the previous dump), and reloads the emptied
staging table from it.  A dump holding a text over its limit fails the
load: that snapshot adds nothing and staging keeps the previous content.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.conform import conform
from starload.plans import retail
from starload.plans.replay import feed_snapshot, snapshot_dates
from starload.session import empty_frame, new_run_dir
from starload.sources.csv import csv_lines, export_csv, landing_path, parse_landed_lines, publish, read_csv_typed, split_parsed
from starload.sources.jdbc import extract_sliced, slice_bounds
from starload.sources.tables import StagingTable, append_rows, ensure_table, read_or_empty, read_table
from starload.spec import FeedSpec

log = logging.getLogger("starload")


def staging_ddl(feed: FeedSpec) -> str:
    return ", ".join(f"{n} {t}" for n, t in feed.columns)


def extract_and_stage(feed_df: DataFrame, feed: FeedSpec, landing_root: str, staging: StagingTable, compression: str = "none") -> bool:
    """One extraction run: dump and publish the snapshot, then reload
    staging from the landed files.  Returns False when the load is rejected."""
    publish(feed_df, landing_root, feed, compression)
    bad = staging.replace_unless(read_csv_typed(feed_df.sparkSession, landing_path(landing_root, feed), feed), "_bad")
    if bad:
        log.error("%s: %d landed rows break the staging schema; staging keeps its previous content", feed.name, bad)
    return not bad


def ingest_feed(spark: SparkSession, feed_table: DataFrame, feed: FeedSpec, run_dir: str) -> DataFrame:
    """Run the extraction for every snapshot in date order; returns the
    rows each accepted run loaded into staging, tagged with SNAP_DT."""
    landing_root = f"{run_dir}/landing"
    staging = StagingTable(spark, f"{run_dir}/staging/{feed.landing_name}", staging_ddl(feed), dict(feed.text_limits))
    loaded = []
    for d in snapshot_dates(feed_table):
        if extract_and_stage(feed_snapshot(feed_table, d), feed, landing_root, staging):
            loaded.append(staging.read().withColumn("SNAP_DT", F.lit(d)))
        else:
            log.error("%s %s: snapshot rejected", feed.name, d)
    if not loaded:
        return empty_frame(spark, staging_ddl(feed) + ", SNAP_DT date")
    return reduce(lambda a, b: a.unionByName(b), loaded)


def _ingest(spark, source_dir, name):
    feed = retail.FEEDS[name]
    return ingest_feed(spark, read_table(spark, source_dir, feed.name), feed, new_run_dir(spark, f"ingest-{name}"))


def ingest_location(spark, source_dir):
    """Daily location extraction through CSV into typed staging."""
    return _ingest(spark, source_dir, "location")


def ingest_region(spark, source_dir):
    """Daily region extraction through CSV into typed staging."""
    return _ingest(spark, source_dir, "region")


def ingest_district(spark, source_dir):
    """Daily district extraction through CSV into typed staging."""
    return _ingest(spark, source_dir, "district")


def ingest_channel(spark, source_dir):
    """Daily channel extraction through CSV into typed staging."""
    return _ingest(spark, source_dir, "channel")


def ingest_area(spark, source_dir):
    """Daily area extraction through CSV into typed staging."""
    return _ingest(spark, source_dir, "area")


def ingest_org_loc(spark, source_dir):
    """Daily organisation extraction through CSV into typed staging."""
    return _ingest(spark, source_dir, "org_loc")


def ingest_region_loc(spark, source_dir):
    """Daily region-bridge extraction through CSV into typed staging."""
    return _ingest(spark, source_dir, "region_loc")


def ingest_district_loc(spark, source_dir):
    """Daily district-bridge extraction through CSV into typed staging."""
    return _ingest(spark, source_dir, "district_loc")


def ingest_channel_loc(spark, source_dir):
    """Daily channel-bridge extraction through CSV into typed staging."""
    return _ingest(spark, source_dir, "channel_loc")


def ingest_sales(spark, source_dir):
    """Daily sales extraction through CSV into typed staging."""
    return _ingest(spark, source_dir, "sales")


def csv_export(spark, source_dir):
    """The latest location snapshot as dump lines (header excluded from the
    rows returned; every written file starts with it)."""
    loc = read_table(spark, source_dir, retail.LOCATION.name)
    last = snapshot_dates(loc)[-1]
    snap = feed_snapshot(loc, last)
    export_csv(snap, f"{new_run_dir(spark, 'export')}/v_location_tr", retail.LOCATION.header)
    return csv_export_lines(snap)


def csv_export_lines(df: DataFrame) -> DataFrame:
    """Dump lines of ``df`` without writing them (one LINE per row)."""
    return df.select(csv_lines(df).alias("LINE"))


def landing_publish(spark, source_dir):
    """Publish the channel snapshots one after another at the feed's landing
    path; what is read back afterwards is exactly the latest snapshot."""
    feed = retail.CHANNEL
    table = read_table(spark, source_dir, feed.name)
    root = f"{new_run_dir(spark, 'landing')}"
    for d in snapshot_dates(table):
        publish(feed_snapshot(table, d), root, feed)
    landed = read_csv_typed(spark, landing_path(root, feed), feed)
    return landed.select("CHANNEL_ID", "CHANNEL_DESC")


def ingest_landed(lines: DataFrame, feed: FeedSpec, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse one feed's landed lines (FILE_NAME, LINE_NO, LINE) once and store
    the result under ``run_dir``.  Returns (typed rows, quarantined lines with
    their text and the reason), which both stay there."""
    own = lines.where(F.col("FILE_NAME").startswith(f"{feed.landing_name}/"))
    parsed = parse_landed_lines(own, feed).withColumn("QUARANTINED", F.col("REASON").isNotNull())
    parsed.write.partitionBy("QUARANTINED").parquet(f"{run_dir}/{feed.landing_name}")
    ddl = ", ".join(f"{n} {t}" for n, t in parsed.dtypes)
    return split_parsed(read_or_empty(lines.sparkSession, f"{run_dir}/{feed.landing_name}", ddl).drop("QUARANTINED"))


def csv_ingest(spark, source_dir):
    """Landed sales CSV lines parsed by position into typed staging rows;
    lines that break the schema are stored beside them with their text."""
    good, _ = ingest_landed(read_table(spark, source_dir, "landing_files"), retail.SALES, new_run_dir(spark, "landed"))
    return good


def full_refresh(spark, source_dir):
    """Load the region snapshots in order into one staging table, each load
    replacing all rows; a snapshot with an over-long description fails and
    leaves the previous content."""
    feed = retail.REGION
    table = read_table(spark, source_dir, feed.name)
    staging = StagingTable(spark, f"{new_run_dir(spark, 'refresh')}/region", staging_ddl(feed), dict(feed.text_limits))
    for d in snapshot_dates(table):
        if not staging.replace(feed_snapshot(table, d)):
            log.error("%s %s: load failed, previous content kept", feed.name, d)
    return staging.read()


def table_copy(spark, source_dir):
    """Append the latest organisation snapshot to an empty table by column
    position (the source's ORG_IS_ACTIVE_FLAG lands in ORG_IS_ACTIVE_FLG)."""
    org = read_table(spark, source_dir, retail.ORG_LOC.name)
    last = snapshot_dates(org)[-1]
    target = StagingTable(
        spark,
        f"{new_run_dir(spark, 'copy')}/org_loc",
        "LOC_ID bigint, ORG_ID bigint, ORG_DESC string, ORG_IS_ACTIVE_FLG boolean",
    )
    target.append(feed_snapshot(org, last))
    return target.read()


def ensure_region_loc(spark, source_dir):
    """Every region-bridge snapshot added to one stored table, which the first
    load creates and the later ones find with its rows."""
    feed = read_table(spark, source_dir, retail.REGION_LOC.name).select("LOC_ID", "REGION_ID", "SNAP_DT")
    path, ddl = f"{new_run_dir(spark, 'ensured')}/region_loc", "LOC_ID bigint, REGION_ID bigint, SNAP_DT date"
    for d in snapshot_dates(feed):
        ensure_table(spark, path, ddl)
        append_rows(feed.where(F.col("SNAP_DT") == F.lit(d)), path)
    return ensure_table(spark, path, ddl)


def jdbc_extract(spark, source_dir, slices: int = 8):
    """The latest sales snapshot read whole in TXN_ID range slices (the
    first slice also takes NULL ids), as a partitioned JDBC read does."""
    sales = read_table(spark, source_dir, retail.SALES.name)
    last = snapshot_dates(sales)[-1]
    view = feed_snapshot(sales, last)
    lo, hi = view.agg(F.min("TXN_ID"), F.max("TXN_ID")).collect()[0]
    bounds = slice_bounds(int(lo or 0), int(hi or 0), slices)
    return extract_sliced(view, "TXN_ID", bounds)


def positional_copy(df: DataFrame, names: list[str]) -> DataFrame:
    """Rows of ``df`` under another table's column names, by position."""
    return conform(df, names)
