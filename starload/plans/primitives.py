"""Single-operator jobs: each applies one building block of the loads to
the feed tables, so the block can be checked on its own.

Every job takes (spark, folder of feed tables).  Where a plain SQL
statement states the same result, it sits beside the job as a constant
(``<NAME>_SQL``) written against the feed tables by name; the tests run it
in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.columns import (
    OPEN_END_TEXT,
    changed,
    concat_key,
    day_key,
    midnight,
    open_end,
    round_half_away,
    text_too_long,
)
from starload.operators.conform import conform, project
from starload.operators.keys import global_rank, key_base, nonnegative
from starload.operators.merge import audit_stamp
from starload.plans import retail
from starload.plans.replay import feed_snapshot, snapshot_dates
from starload.sources.tables import read_table

LOC_COLS = retail.LOCATION.names


def _loc(spark, source_dir) -> DataFrame:
    return read_table(spark, source_dir, "v_location_tr")


def _sales(spark, source_dir) -> DataFrame:
    return read_table(spark, source_dir, "v_sales_txn_day")


def _loc_days(spark, source_dir):
    """The first two location snapshots, bound by position to staging names."""
    loc = _loc(spark, source_dir)
    d = snapshot_dates(loc)
    old = conform(feed_snapshot(loc, d[0]), LOC_COLS)
    new = conform(feed_snapshot(loc, d[1]), LOC_COLS)
    return old, new, d


# -- projections and casts ---------------------------------------------------

POSITIONAL_CONFORM_SQL = """
SELECT LOC_ID, LOC_NAME, LOC_DESC, LOC_IS_ACTIVE_FLG AS LOC_IS_ACTIVE, LOC_START_DATE, LOC_IS_OPEN, SNAP_DT
FROM v_location_tr
"""


def positional_conform(spark, source_dir):
    """Feed columns renamed to the staging names by position."""
    loc = _loc(spark, source_dir)
    feed_cols = [c for c in loc.columns if c != "SNAP_DT"]
    return conform(loc.select(*feed_cols, "SNAP_DT"), LOC_COLS + ["SNAP_DT"])


TYPED_CAST_SQL = """
SELECT CAST(CAST(TXN_DT AS DATE) AS TIMESTAMP) AS TXN_DT,
       CAST(CAST(BUSINESS_DT AS DATE) AS TIMESTAMP) AS BUSINESS_DT,
       TXN_ID, ITEM_ID, LOC_ID, TXN_TYP, SALES_AMOUNT,
       CAST(CASE WHEN SALES_QUANTITY >= 0 THEN floor(SALES_QUANTITY + 0.5)
                 ELSE -floor(-SALES_QUANTITY + 0.5) END AS DOUBLE) AS SALES_QUANTITY,
       SALES_COST, SALES_DISCOUNT, SNAP_DT,
       coalesce(length(TXN_TYP) > 5, false) AS TYP_TOO_LONG
FROM v_sales_txn_day
"""


def typed_cast(spark, source_dir):
    """The sales work table's casts: timestamps to midnight, quantity to the
    nearest integer (halves away from zero) as a float, type length flag."""
    s = _sales(spark, source_dir)
    return s.select(
        midnight(F.col("TXN_DT")).alias("TXN_DT"),
        midnight(F.col("BUSINESS_DT")).alias("BUSINESS_DT"),
        "TXN_ID", "ITEM_ID", "LOC_ID", "TXN_TYP", "SALES_AMOUNT",
        round_half_away(F.col("SALES_QUANTITY")).cast("double").alias("SALES_QUANTITY"),
        "SALES_COST", "SALES_DISCOUNT", "SNAP_DT",
        text_too_long(F.col("TXN_TYP"), 5).alias("TYP_TOO_LONG"),
    )


NAMED_PROJECTION_SQL = """
SELECT CHAIN, AREA, REGION AS REGION_ID, DISTRICT AS DISTRICT_ID, DISTRICT_NAME AS DISTRICT_DESC, SNAP_DT
FROM v_hier_district
"""


def named_projection(spark, source_dir):
    """Hierarchy feed columns selected by name under the target's names."""
    h = read_table(spark, source_dir, "v_hier_district")
    return project(
        h,
        {
            "CHAIN": "CHAIN",
            "AREA": "AREA",
            "REGION_ID": "REGION",
            "DISTRICT_ID": "DISTRICT",
            "DISTRICT_DESC": "DISTRICT_NAME",
            "SNAP_DT": "SNAP_DT",
        },
    )


NONNEGATIVE_FILTER_SQL = "SELECT * FROM v_location_tr WHERE LOC_ID >= 0"


def nonnegative_filter(spark, source_dir):
    """Rows that feed the key base: non-NULL, non-negative ids."""
    return nonnegative(_loc(spark, source_dir), "LOC_ID")


# -- comparisons and stamps ----------------------------------------------------

CHANGE_DETECT_SQL = """
WITH d AS (SELECT DISTINCT SNAP_DT FROM v_location_tr),
     o AS (SELECT * FROM v_location_tr WHERE SNAP_DT = (SELECT min(SNAP_DT) FROM d)),
     n AS (SELECT * FROM v_location_tr WHERE SNAP_DT = (SELECT min(SNAP_DT) FROM d
                                                    WHERE SNAP_DT > (SELECT min(SNAP_DT) FROM d)))
SELECT o.LOC_ID, o.LOC_DESC AS OLD_DESC, n.LOC_DESC AS NEW_DESC,
       (o.LOC_NAME <> n.LOC_NAME OR o.LOC_DESC <> n.LOC_DESC OR o.LOC_IS_ACTIVE_FLG <> n.LOC_IS_ACTIVE_FLG
        OR o.LOC_IS_OPEN <> n.LOC_IS_OPEN OR o.LOC_START_DATE <> n.LOC_START_DATE) AS CHANGED,
       (o.LOC_NAME IS DISTINCT FROM n.LOC_NAME OR o.LOC_DESC IS DISTINCT FROM n.LOC_DESC
        OR o.LOC_IS_ACTIVE_FLG IS DISTINCT FROM n.LOC_IS_ACTIVE_FLG OR o.LOC_IS_OPEN IS DISTINCT FROM n.LOC_IS_OPEN
        OR o.LOC_START_DATE IS DISTINCT FROM n.LOC_START_DATE) AS CHANGED_NULL_SAFE
FROM o JOIN n ON o.LOC_ID = n.LOC_ID
"""


def change_detect(spark, source_dir):
    """Every old/new pair with the same id, with the plain (three-valued)
    and the null-safe change flags over the five tracked columns."""
    old, new, _ = _loc_days(spark, source_dir)
    tracked = retail.DWH_LOCATION_LU.tracked
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in LOC_COLS])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in LOC_COLS])
    j = o.join(n, o["o_LOC_ID"] == n["n_LOC_ID"])
    oc = {c: F.col(f"o_{c}") for c in tracked}
    nc = {c: F.col(f"n_{c}") for c in tracked}
    return j.select(
        F.col("o_LOC_ID").alias("LOC_ID"),
        F.col("o_LOC_DESC").alias("OLD_DESC"),
        F.col("n_LOC_DESC").alias("NEW_DESC"),
        changed(oc, nc).alias("CHANGED"),
        changed(oc, nc, null_safe=True).alias("CHANGED_NULL_SAFE"),
    )


AUDIT_STAMP_SQL = f"""
SELECT LOC_ID, LOC_NAME, LOC_DESC, LOC_IS_ACTIVE_FLG AS LOC_IS_ACTIVE, LOC_START_DATE, LOC_IS_OPEN,
       CAST(SNAP_DT AS TIMESTAMP) AS REC_START_TS, TIMESTAMP '{OPEN_END_TEXT}' AS REC_END_TS,
       false AS REC_CLOSE_FLG
FROM v_location_tr WHERE SNAP_DT = (SELECT min(SNAP_DT) FROM v_location_tr)
"""


def audit_stamp_job(spark, source_dir):
    """First location snapshot stamped as rows entering the dimension."""
    old, _, d = _loc_days(spark, source_dir)
    return audit_stamp(old, d[0])


DAY_KEY_SQL = """
SELECT TXN_ID, ITEM_ID, SNAP_DT, TXN_DT, CAST(CAST(TXN_DT AS DATE) AS TIMESTAMP) AS DAY_KEY FROM v_sales_txn_day
"""


def day_key_job(spark, source_dir):
    """The fact's day key (midnight of the transaction time) per sales row."""
    s = _sales(spark, source_dir)
    return s.select("TXN_ID", "ITEM_ID", "SNAP_DT", "TXN_DT", day_key(F.col("TXN_DT")).alias("DAY_KEY"))


# -- joins -----------------------------------------------------------------------

_OLD_NEW = """
WITH d AS (SELECT DISTINCT SNAP_DT FROM v_location_tr),
     o AS (SELECT LOC_ID, LOC_NAME, LOC_DESC, LOC_IS_ACTIVE_FLG AS LOC_IS_ACTIVE, LOC_START_DATE, LOC_IS_OPEN
           FROM v_location_tr WHERE SNAP_DT = (SELECT min(SNAP_DT) FROM d)),
     n AS (SELECT LOC_ID, LOC_NAME, LOC_DESC, LOC_IS_ACTIVE_FLG AS LOC_IS_ACTIVE, LOC_START_DATE, LOC_IS_OPEN
           FROM v_location_tr WHERE SNAP_DT = (SELECT min(SNAP_DT) FROM d
                                           WHERE SNAP_DT > (SELECT min(SNAP_DT) FROM d)))
"""

MERGE_MATCH_SQL = _OLD_NEW + """
SELECT o.LOC_ID, o.LOC_DESC AS OLD_DESC, n.LOC_DESC AS NEW_DESC, n.LOC_ID IS NOT NULL AS MATCHED
FROM o LEFT JOIN n ON o.LOC_ID = n.LOC_ID
"""


def merge_match(spark, source_dir):
    """Current rows paired with snapshot rows on the id, unmatched current
    rows kept with MATCHED false (the merge's WHEN MATCHED side)."""
    old, new, d = _loc_days(spark, source_dir)
    target = audit_stamp(old, d[0]).withColumn("LOC_KEY", F.lit(0).cast("bigint"))
    n = new.select(F.col("LOC_ID").alias("_n_id"), F.col("LOC_DESC").alias("NEW_DESC"))
    j = target.join(n, target["LOC_ID"] == n["_n_id"], "left")
    return j.select("LOC_ID", F.col("LOC_DESC").alias("OLD_DESC"), "NEW_DESC", F.col("_n_id").isNotNull().alias("MATCHED"))


MERGE_NEW_ROWS_SQL = _OLD_NEW + """
SELECT * FROM n WHERE n.LOC_ID IS NULL OR NOT EXISTS (SELECT 1 FROM o WHERE o.LOC_ID = n.LOC_ID)
"""


def merge_new_rows(spark, source_dir):
    """Snapshot rows the merge would insert (no current row with the id)."""
    old, new, _ = _loc_days(spark, source_dir)
    ids = old.select("LOC_ID").where(F.col("LOC_ID").isNotNull()).distinct()
    return new.join(ids, "LOC_ID", "left_anti").select(*LOC_COLS)


CONCAT_KEY_MATCH_SQL = """
WITH d AS (SELECT DISTINCT SNAP_DT FROM v_sales_txn_day),
     t AS (SELECT TXN_ID, ITEM_ID FROM v_sales_txn_day WHERE SNAP_DT = (SELECT min(SNAP_DT) FROM d)),
     s AS (SELECT TXN_ID, ITEM_ID FROM v_sales_txn_day WHERE SNAP_DT = (SELECT min(SNAP_DT) FROM d
                                                        WHERE SNAP_DT > (SELECT min(SNAP_DT) FROM d)))
SELECT t.TXN_ID AS T_TXN_ID, t.ITEM_ID AS T_ITEM_ID, s.TXN_ID AS S_TXN_ID, s.ITEM_ID AS S_ITEM_ID,
       (t.TXN_ID = s.TXN_ID AND t.ITEM_ID = s.ITEM_ID) AS SAME_PAIR
FROM t JOIN s ON CAST(t.TXN_ID AS VARCHAR) || CAST(t.ITEM_ID AS VARCHAR) = CAST(s.TXN_ID AS VARCHAR) || CAST(s.ITEM_ID AS VARCHAR)
"""


def concat_key_match(spark, source_dir):
    """Sales lines of two days matched on the ids concatenated as text,
    exposing false matches such as (12, 345) against (123, 45)."""
    s = _sales(spark, source_dir)
    d = snapshot_dates(s)
    t = feed_snapshot(s, d[0]).select(
        F.col("TXN_ID").alias("T_TXN_ID"), F.col("ITEM_ID").alias("T_ITEM_ID"),
        concat_key(F.col("TXN_ID"), F.col("ITEM_ID")).alias("_k"),
    )
    n = feed_snapshot(s, d[1]).select(
        F.col("TXN_ID").alias("S_TXN_ID"), F.col("ITEM_ID").alias("S_ITEM_ID"),
        concat_key(F.col("TXN_ID"), F.col("ITEM_ID")).alias("_k2"),
    )
    j = t.join(n, t["_k"] == n["_k2"])
    return j.select(
        "T_TXN_ID", "T_ITEM_ID", "S_TXN_ID", "S_ITEM_ID",
        ((F.col("T_TXN_ID") == F.col("S_TXN_ID")) & (F.col("T_ITEM_ID") == F.col("S_ITEM_ID"))).alias("SAME_PAIR"),
    )


NOT_IN_ANTI_SQL = _OLD_NEW + """
SELECT * FROM o WHERE o.LOC_ID NOT IN (SELECT LOC_ID FROM n)
"""


def not_in_anti(spark, source_dir):
    """``LOC_ID NOT IN (snapshot ids)`` with SQL's NULL rules, computed as
    an anti join plus two guards from one aggregate (an empty snapshot
    selects everything; a NULL id in it selects nothing)."""
    old, new, _ = _loc_days(spark, source_dir)
    g = new.agg(F.count(F.lit(1)).alias("n"), F.max(F.col("LOC_ID").isNull().cast("int")).alias("null_id")).collect()[0]
    if g["n"] == 0:
        return old
    if g["null_id"]:
        return old.limit(0)
    ids = new.select("LOC_ID").distinct()
    return old.where(F.col("LOC_ID").isNotNull()).join(ids, "LOC_ID", "left_anti").select(*LOC_COLS)


SCALAR_SUBQUERY_SQL = """
SELECT l.LOC_ID, l.SNAP_DT,
       coalesce((SELECT max(x.LOC_ID) FROM v_location_tr x WHERE x.SNAP_DT = l.SNAP_DT AND x.LOC_ID >= 0), 0) AS BASE
FROM v_location_tr l
"""


def scalar_subquery(spark, source_dir):
    """Each row with its snapshot's key base (one aggregate per snapshot,
    joined back; the aggregate has one row per day)."""
    loc = _loc(spark, source_dir)
    bases = loc.groupBy("SNAP_DT").agg(key_base(F.col("LOC_ID")).alias("BASE"))
    return loc.select("LOC_ID", "SNAP_DT").join(bases, "SNAP_DT").select("LOC_ID", "SNAP_DT", "BASE")


# -- aggregates and ranks ------------------------------------------------------

MAX_KEY_BASE_SQL = """
SELECT SNAP_DT,
       coalesce(max(CASE WHEN TXN_ID >= 0 THEN TXN_ID END), 0) AS TXN_BASE,
       coalesce(max(CASE WHEN ITEM_ID >= 0 THEN ITEM_ID END), 0) AS ITEM_BASE,
       coalesce(max(CASE WHEN LOC_ID >= 0 THEN LOC_ID END), 0) AS LOC_BASE
FROM v_sales_txn_day GROUP BY SNAP_DT
"""


def max_key_base(spark, source_dir):
    """Key bases per sales snapshot (partial aggregates, then final)."""
    s = _sales(spark, source_dir)
    return s.groupBy("SNAP_DT").agg(
        key_base(F.col("TXN_ID")).alias("TXN_BASE"),
        key_base(F.col("ITEM_ID")).alias("ITEM_BASE"),
        key_base(F.col("LOC_ID")).alias("LOC_BASE"),
    )


DISTINCT_KEYS_SQL = "SELECT DISTINCT SNAP_DT, LOC_ID FROM v_area_tr"


def distinct_keys(spark, source_dir):
    """The live-key set per snapshot that closing compares against."""
    return read_table(spark, source_dir, "v_area_tr").select("SNAP_DT", "LOC_ID").distinct()


GLOBAL_RANK_SQL = """
SELECT TXN_ID, ITEM_ID, SNAP_DT, RANK() OVER (ORDER BY TXN_ID ASC NULLS LAST) AS RNK FROM v_sales_txn_day
"""


def global_rank_job(spark, source_dir):
    """Rank of every sales row by TXN_ID over the whole table."""
    s = _sales(spark, source_dir).select("TXN_ID", "ITEM_ID", "SNAP_DT")
    return global_rank(s, "TXN_ID", out="RNK")


GLOBAL_DENSE_RANK_SQL = """
SELECT ITEM_ID, DENSE_RANK() OVER (ORDER BY ITEM_ID ASC NULLS LAST) AS DRNK, N_ROWS
FROM (SELECT ITEM_ID, count(*) AS N_ROWS FROM v_sales_txn_day GROUP BY ITEM_ID)
"""


def global_dense_rank_job(spark, source_dir):
    """Dense rank of each distinct ITEM_ID over the whole table."""
    from starload.operators.keys import rank_keys

    keys = _sales(spark, source_dir).groupBy("ITEM_ID").agg(F.count(F.lit(1)).alias("N_ROWS"))
    return rank_keys(keys, ["ITEM_ID"], "DRNK", dense=True).select("ITEM_ID", "DRNK", "N_ROWS")


PREVIEW_ROWS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY SALES_AMOUNT DESC NULLS LAST, TXN_ID ASC NULLS LAST,
         ITEM_ID ASC NULLS LAST, SNAP_DT ASC NULLS LAST, LOC_ID ASC NULLS LAST) AS INTEGER) AS RANK_NO,
         TXN_ID, ITEM_ID, SNAP_DT, SALES_AMOUNT
  FROM v_sales_txn_day) WHERE RANK_NO <= 100
"""


def preview_rows(spark, source_dir, n: int = 100):
    """The first rows of the sales feed in a stated order, for checking a
    load by eye (a top-k: each task keeps its best n, then they merge)."""
    s = _sales(spark, source_dir)
    order = [
        F.col("SALES_AMOUNT").desc_nulls_last(),
        F.col("TXN_ID").asc_nulls_last(),
        F.col("ITEM_ID").asc_nulls_last(),
        F.col("SNAP_DT").asc_nulls_last(),
        F.col("LOC_ID").asc_nulls_last(),
    ]
    top = s.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("RANK_NO"), "TXN_ID", "ITEM_ID", "SNAP_DT", "SALES_AMOUNT")


# -- scalar functions ------------------------------------------------------------

FN_UPPER_SQL = "SELECT DISTINCT LOC_NAME, upper(LOC_NAME) AS UPPER_NAME FROM v_location_tr WHERE LOC_NAME IS NOT NULL"


def fn_upper(spark, source_dir):
    """Distinct location names with their upper-case form."""
    loc = _loc(spark, source_dir)
    return loc.select("LOC_NAME").where(F.col("LOC_NAME").isNotNull()).distinct().select(
        "LOC_NAME", F.upper("LOC_NAME").alias("UPPER_NAME")
    )


FN_CONCAT_SQL = """
SELECT TXN_ID, ITEM_ID, CAST(TXN_ID AS VARCHAR) || CAST(ITEM_ID AS VARCHAR) AS KEY_TEXT
FROM (SELECT DISTINCT TXN_ID, ITEM_ID FROM v_sales_txn_day)
"""


def fn_concat(spark, source_dir):
    """The fact's text match key per distinct id pair (NULL-propagating)."""
    s = _sales(spark, source_dir).select("TXN_ID", "ITEM_ID").distinct()
    return s.withColumn("KEY_TEXT", concat_key(F.col("TXN_ID"), F.col("ITEM_ID")))


FN_NULL_HANDLING_SQL = """
SELECT TXN_ID, ITEM_ID, SNAP_DT, SALES_DISCOUNT, coalesce(SALES_DISCOUNT, 0.0) AS DISC_OR_ZERO,
       nullif(SALES_DISCOUNT, 0) AS DISC_NULLIF
FROM v_sales_txn_day
"""


def fn_null_handling(spark, source_dir):
    """A NULL replaced by a default, and a sentinel 0 turned into NULL."""
    s = _sales(spark, source_dir)
    return s.select(
        "TXN_ID", "ITEM_ID", "SNAP_DT", "SALES_DISCOUNT",
        F.coalesce(F.col("SALES_DISCOUNT"), F.lit(0.0)).alias("DISC_OR_ZERO"),
        F.nullif(F.col("SALES_DISCOUNT"), F.lit(0.0)).alias("DISC_NULLIF"),
    )


FN_TIMESTAMPS_SQL = f"""
SELECT DISTINCT SNAP_DT, CAST(SNAP_DT AS TIMESTAMP) AS AS_OF, TIMESTAMP '{OPEN_END_TEXT}' AS OPEN_END
FROM v_location_tr
"""


def fn_timestamps(spark, source_dir):
    """Each snapshot's load time and the open-ended end literal, both
    zone-free, so the session's time zone cannot move them."""
    loc = _loc(spark, source_dir).select("SNAP_DT").distinct()
    return loc.select("SNAP_DT", F.col("SNAP_DT").cast("timestamp_ntz").alias("AS_OF"), open_end().alias("OPEN_END"))


FN_OPERATORS_SQL = """
SELECT LOC_ID, SNAP_DT, LOC_ID + 1 AS NEXT_ID, LOC_ID >= 0 AS NONNEG,
       LOC_IS_ACTIVE_FLG AND LOC_IS_OPEN AS BOTH, LOC_IS_ACTIVE_FLG OR LOC_IS_OPEN AS EITHER
FROM v_location_tr
"""


def fn_operators(spark, source_dir):
    """Addition, comparison and three-valued AND/OR on feed rows."""
    loc = _loc(spark, source_dir)
    return loc.select(
        "LOC_ID", "SNAP_DT",
        (F.col("LOC_ID") + F.lit(1)).alias("NEXT_ID"),
        (F.col("LOC_ID") >= 0).alias("NONNEG"),
        (F.col("LOC_IS_ACTIVE_FLG") & F.col("LOC_IS_OPEN")).alias("BOTH"),
        (F.col("LOC_IS_ACTIVE_FLG") | F.col("LOC_IS_OPEN")).alias("EITHER"),
    )

