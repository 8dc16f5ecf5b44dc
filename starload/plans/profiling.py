"""Feed profiling and change analysis run before (or beside) the loads.

All of these are aggregations and equi-joins on the feed tables.  Set
comparisons ("did the rows of this id change between two snapshots?") are
done by counting: two sets of distinct rows are equal exactly when both
have the same size and that many rows appear in both, which needs a join
on the full row but never pairs the rows of one id with each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.columns import text_too_long
from starload.plans import retail
from starload.plans.replay import feed_snapshot, snapshot_dates
from starload.sources.tables import read_table

SNAP = "SNAP_DT"

# Feed table -> id columns used for profiling.
FEED_IDS = {
    "v_location_tr": ["LOC_ID"],
    "v_region_tr": ["REGION_ID"],
    "v_district_tr": ["DISTRICT_ID"],
    "v_channel_tr": ["CHANNEL_ID"],
    "v_area_tr": ["LOC_ID"],
    "v_org_loc": ["LOC_ID"],
    "v_region_loc": ["LOC_ID"],
    "v_district_loc": ["LOC_ID"],
    "v_channel_loc": ["LOC_ID"],
    "v_sales_txn_day": ["TXN_ID", "ITEM_ID"],
}
# Text limit in characters per column; every other text column allows 40.
TEXT_LIMITS = {"TXN_TYP": 5}
DEFAULT_TEXT_LIMIT = 40


def _any(cols):
    return reduce(lambda a, b: a | b, cols) if cols else F.lit(False)


def _all(cols):
    return reduce(lambda a, b: a & b, cols) if cols else F.lit(True)


def profile_feed(df: DataFrame, feed: str, ids: list[str]) -> DataFrame:
    """One row per snapshot of one feed with the pre-load checks."""
    cols = [c for c in df.columns if c != SNAP]
    texts = [c for c, t in df.dtypes if t == "string" and c != SNAP]
    too_long = _any([text_too_long(F.col(c), TEXT_LIMITS.get(c, DEFAULT_TEXT_LIMIT)) for c in texts])
    # distinct rows with their multiplicity (NULL equals NULL in grouping)
    rows = df.groupBy(SNAP, *cols).agg(F.count(F.lit(1)).alias("_n"))
    id_ok = _all([F.col(c).isNotNull() for c in ids])
    per_id = (
        rows.where(id_ok)
        .groupBy(SNAP, *ids)
        .agg(F.count(F.lit(1)).alias("_d"))
        .groupBy(SNAP)
        .agg(F.sum((F.col("_d") > 1).cast("bigint")).alias("N_CONFLICT_IDS"))
    )
    base = rows.groupBy(SNAP).agg(
        F.sum("_n").alias("N_ROWS"),
        F.sum(F.when(~id_ok, F.col("_n")).otherwise(0)).alias("N_NULL_ID"),
        F.sum(F.when(_any([F.col(c) < 0 for c in ids]), F.col("_n")).otherwise(0)).alias("N_NEG_ID"),
        (F.sum("_n") - F.count(F.lit(1))).alias("N_EXTRA_COPIES"),
        F.sum(F.when(too_long, F.col("_n")).otherwise(0)).alias("N_TOO_LONG"),
    )
    out = base.join(per_id, SNAP, "left")
    return out.select(
        F.lit(feed).alias("FEED"),
        SNAP,
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ["N_ROWS", "N_NULL_ID", "N_NEG_ID", "N_EXTRA_COPIES", "N_CONFLICT_IDS", "N_TOO_LONG"]
        ],
    )


def feed_validation(spark, source_dir):
    """Profile every snapshot of the ten feeds: rows, NULL and negative ids,
    extra copies, ids carried by differing rows, text over its limit."""
    parts = [profile_feed(read_table(spark, source_dir, f), f, ids) for f, ids in FEED_IDS.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


DUPLICATE_SOURCE_KEYS_SQL = """
SELECT SNAP_DT, LOC_ID, sum(n) AS N_ROWS, count(*) AS N_DISTINCT
FROM (SELECT SNAP_DT, LOC_ID, LOC_NAME, LOC_DESC, LOC_IS_ACTIVE_FLG, LOC_START_DATE, LOC_IS_OPEN, count(*) AS n
      FROM v_location_tr WHERE LOC_ID IS NOT NULL
      GROUP BY ALL)
GROUP BY SNAP_DT, LOC_ID HAVING count(*) >= 2
"""


def duplicate_source_keys(spark, source_dir):
    """Ids a location snapshot carries on two or more differing rows."""
    loc = read_table(spark, source_dir, "v_location_tr").where(F.col("LOC_ID").isNotNull())
    rows = loc.groupBy(*loc.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        rows.groupBy(SNAP, "LOC_ID")
        .agg(F.sum("_n").cast("bigint").alias("N_ROWS"), F.count(F.lit(1)).cast("bigint").alias("N_DISTINCT"))
        .where(F.col("N_DISTINCT") >= 2)
    )


def _previous_dates(df: DataFrame) -> DataFrame:
    """(SNAP_DT, PREV) for consecutive snapshot dates; one row per day."""
    d = df.select(SNAP).distinct()
    return d.withColumn("PREV", F.lag(SNAP).over(Window.orderBy(SNAP)))


def snapshot_diff(spark, source_dir):
    """Change feed between consecutive location snapshots: 'I' for an id
    only in the newer one, 'D' only in the older, 'U' when its set of
    distinct rows differs; unchanged ids give no row."""
    loc = read_table(spark, source_dir, "v_location_tr").where(F.col("LOC_ID").isNotNull())
    values = [c for c in loc.columns if c not in (SNAP, "LOC_ID")]
    pairs = _previous_dates(loc).where(F.col("PREV").isNotNull())
    d = loc.select(SNAP, "LOC_ID", *values).distinct()
    cnt = d.groupBy(SNAP, "LOC_ID").agg(F.count(F.lit(1)).alias("_c"))
    now = pairs.join(cnt, SNAP).select(SNAP, "PREV", "LOC_ID", F.col("_c").alias("N_NOW"))
    before = pairs.join(cnt.withColumnRenamed(SNAP, "PREV"), "PREV").select(
        SNAP, "PREV", "LOC_ID", F.col("_c").alias("N_PREV")
    )
    sides = now.join(before, [SNAP, "PREV", "LOC_ID"], "full_outer")
    cur = d.join(pairs, SNAP)
    old = d.select(F.col(SNAP).alias("_p"), *[F.col(c).alias(f"_o_{c}") for c in ["LOC_ID"] + values])
    cond = [cur["PREV"] == old["_p"]] + [cur[c].eqNullSafe(old[f"_o_{c}"]) for c in ["LOC_ID"] + values]
    common = cur.join(old, cond).groupBy(SNAP, "LOC_ID").agg(F.count(F.lit(1)).alias("N_BOTH"))
    j = sides.join(common, [SNAP, "LOC_ID"], "left")
    kind = (
        F.when(F.col("N_PREV").isNull(), F.lit("I"))
        .when(F.col("N_NOW").isNull(), F.lit("D"))
        .when(
            (F.col("N_NOW") != F.col("N_PREV")) | (F.coalesce(F.col("N_BOTH"), F.lit(0)) != F.col("N_NOW")), F.lit("U")
        )
    )
    return j.select(SNAP, "LOC_ID", kind.alias("CHANGE_TYPE")).where(F.col("CHANGE_TYPE").isNotNull())


def sales_corrections(spark, source_dir):
    """Sales lines re-sent with different values than when last seen: per
    line and snapshot, its distinct rows against those of the latest
    earlier snapshot that carried the line."""
    s = read_table(spark, source_dir, "v_sales_txn_day").where(
        F.col("TXN_ID").isNotNull() & F.col("ITEM_ID").isNotNull()
    )
    keys = ["TXN_ID", "ITEM_ID"]
    values = list(retail.SALES_TRACKED)
    d = s.select(SNAP, *keys, *values).distinct()
    cnt = d.groupBy(*keys, SNAP).agg(F.count(F.lit(1)).alias("N_NOW"))
    # the latest earlier snapshot of each line: one row per (line, day)
    w = Window.partitionBy(*keys).orderBy(SNAP)
    cnt = cnt.withColumn("PREV_SNAP_DT", F.lag(SNAP).over(w)).withColumn("N_PREV", F.lag("N_NOW").over(w))
    cnt = cnt.where(F.col("PREV_SNAP_DT").isNotNull())
    cur = d.join(cnt.select(*keys, SNAP, "PREV_SNAP_DT"), keys + [SNAP])
    old = d.select(F.col(SNAP).alias("_p"), *[F.col(c).alias(f"_o_{c}") for c in keys + values])
    cond = [cur["PREV_SNAP_DT"] == old["_p"]] + [cur[c].eqNullSafe(old[f"_o_{c}"]) for c in keys + values]
    common = cur.join(old, cond).groupBy(*keys, SNAP).agg(F.count(F.lit(1)).alias("N_BOTH"))
    j = cnt.join(common, keys + [SNAP], "left")
    differs = (F.col("N_NOW") != F.col("N_PREV")) | (F.coalesce(F.col("N_BOTH"), F.lit(0)) != F.col("N_NOW"))
    return j.where(differs).select(*keys, SNAP, "PREV_SNAP_DT")


LATE_SALES_LINES_SQL = """
SELECT TXN_ID, ITEM_ID, LOC_ID, BUSINESS_DT, SNAP_DT,
       CAST(date_diff('day', CAST(BUSINESS_DT AS DATE), SNAP_DT) - 1 AS INTEGER) AS DAYS_LATE
FROM v_sales_txn_day
WHERE BUSINESS_DT IS NOT NULL AND date_diff('day', CAST(BUSINESS_DT AS DATE), SNAP_DT) - 1 >= 1
"""


def late_sales_lines(spark, source_dir):
    """Sales lines sent later than the day after their business day."""
    s = read_table(spark, source_dir, "v_sales_txn_day").where(F.col("BUSINESS_DT").isNotNull())
    late = (F.datediff(F.col(SNAP), F.to_date("BUSINESS_DT")) - 1).cast("int")
    return s.select("TXN_ID", "ITEM_ID", "LOC_ID", "BUSINESS_DT", SNAP, late.alias("DAYS_LATE")).where(
        F.col("DAYS_LATE") >= 1
    )


GROUP_FEEDS = [
    ("v_area_tr", "AREA", "AREA_ID"),
    ("v_org_loc", "ORG", "ORG_ID"),
    ("v_region_loc", "REGION", "REGION_ID"),
    ("v_district_loc", "DISTRICT", "DISTRICT_ID"),
    ("v_channel_loc", "CHANNEL", "CHANNEL_ID"),
]

LOCATION_CONFORMED_VIEW_SQL = """
WITH l AS (SELECT DISTINCT LOC_ID FROM v_location_tr
           WHERE LOC_ID IS NOT NULL AND SNAP_DT = (SELECT max(SNAP_DT) FROM v_location_tr)),
g AS (
  SELECT LOC_ID, 'AREA' AS GROUP_TYPE, AREA_ID AS GROUP_ID FROM v_area_tr WHERE SNAP_DT = (SELECT max(SNAP_DT) FROM v_location_tr)
  UNION SELECT LOC_ID, 'ORG', ORG_ID FROM v_org_loc WHERE SNAP_DT = (SELECT max(SNAP_DT) FROM v_location_tr)
  UNION SELECT LOC_ID, 'REGION', REGION_ID FROM v_region_loc WHERE SNAP_DT = (SELECT max(SNAP_DT) FROM v_location_tr)
  UNION SELECT LOC_ID, 'DISTRICT', DISTRICT_ID FROM v_district_loc WHERE SNAP_DT = (SELECT max(SNAP_DT) FROM v_location_tr)
  UNION SELECT LOC_ID, 'CHANNEL', CHANNEL_ID FROM v_channel_loc WHERE SNAP_DT = (SELECT max(SNAP_DT) FROM v_location_tr))
SELECT DISTINCT g.LOC_ID, g.GROUP_TYPE, g.GROUP_ID FROM g JOIN l ON g.LOC_ID = l.LOC_ID WHERE g.GROUP_ID IS NOT NULL
"""


def location_conformed_view(spark, source_dir):
    """Every group a location belongs to in the latest snapshot, across the
    five location feeds, as one long table."""
    loc = read_table(spark, source_dir, "v_location_tr")
    last = snapshot_dates(loc)[-1]
    ids = feed_snapshot(loc, last).select("LOC_ID").where(F.col("LOC_ID").isNotNull()).distinct()
    parts = []
    for table, kind, col in GROUP_FEEDS:
        g = feed_snapshot(read_table(spark, source_dir, table), last)
        parts.append(g.select("LOC_ID", F.lit(kind).alias("GROUP_TYPE"), F.col(col).alias("GROUP_ID")))
    groups = reduce(lambda a, b: a.unionByName(b), parts).where(
        F.col("LOC_ID").isNotNull() & F.col("GROUP_ID").isNotNull()
    )
    return groups.join(ids, "LOC_ID", "left_semi").distinct()


def feed_cardinality_approx(spark, source_dir, bits: int = 14):
    """Distinct transactions and items per (snapshot, location).

    One pass of HyperLogLog sketches with ``2**bits`` cells, merged before the
    shuffle, so that the hot location costs no more than any other.  Small
    groups are counted exactly by the sketch itself; the relative error of
    large ones is below one percent.
    """

    def distinct(col):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, bits)), F.lit(0)).cast("bigint")

    return read_table(spark, source_dir, "v_sales_txn_day").groupBy(SNAP, "LOC_ID").agg(
        F.count("*").alias("N_ROWS"), distinct("TXN_ID").alias("TXN_EST"), distinct("ITEM_ID").alias("ITEM_EST")
    )


def sales_quantile_approx(spark, source_dir, accuracy: int = 10000):
    """Median and 99th percentile of line amounts per snapshot, from
    mergeable quantile sketches (rank error about 1/accuracy)."""
    s = read_table(spark, source_dir, "v_sales_txn_day").where(F.col("SALES_AMOUNT").isNotNull())
    q = F.percentile_approx("SALES_AMOUNT", [0.5, 0.99], accuracy)
    return s.groupBy(SNAP).agg(F.count(F.lit(1)).alias("N_AMOUNTS"), q.alias("_q")).select(
        SNAP, F.col("N_AMOUNTS").cast("bigint"), F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P99")
    )
