"""Daily load jobs over a folder of feed tables.

Every function here takes a Spark session and the folder holding the feed
tables (``v_location_tr.parquet`` and so on) and returns a DataFrame.  Jobs
that fold several snapshots write each intermediate table under the
session's checkpoint folder and return the final one read back.

Snapshots are addressed by their position in date order: the first, the
second and the latest day of a feed.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import open_end, text_too_long, yes_no
from starload.operators.keys import assign_keys, global_rank, key_base
from starload.operators.merge import (
    changed_match_counts,
    match_key,
    merge_snapshot,
    merge_touched,
    put_over,
    snapshot_stats,
    soft_close,
)
from starload.plans import retail
from starload.plans.replay import (
    fact_folder,
    feed_snapshot,
    load_source,
    replay,
    replay_fact_safe,
    replay_states,
    snapshot_dates,
    store_fact_safe,
)
from starload.session import broadcast_if_few, empty_frame, materialize, new_run_dir
from starload.sources.tables import read_table
from starload.sources.versions import CHANGE, read_changes
from starload.spec import FeedSpec, Policy

log = logging.getLogger("starload")


def _feed(spark, source_dir, feed: FeedSpec) -> DataFrame:
    return read_table(spark, source_dir, feed.name)


def _load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    feed, spec = retail.LOADS[name]
    return replay(spark, _feed(spark, source_dir, feed), feed, spec, new_run_dir(spark, spec.name.lower()))


def load_location(spark, source_dir):
    """Location dimension replayed from its daily snapshots (legacy rules)."""
    return _load(spark, source_dir, "location")


def load_region(spark, source_dir):
    """Region dimension replayed from its daily snapshots (legacy rules)."""
    return _load(spark, source_dir, "region")


def load_district(spark, source_dir):
    """District dimension replayed from its daily snapshots (legacy rules)."""
    return _load(spark, source_dir, "district")


def load_channel(spark, source_dir):
    """Channel dimension replayed from its daily snapshots (legacy rules)."""
    return _load(spark, source_dir, "channel")


def load_area(spark, source_dir):
    """Location-to-area bridge, matched on the area id (legacy rules)."""
    return _load(spark, source_dir, "area")


def load_org_loc(spark, source_dir):
    """Location-to-organisation bridge, matched on the organisation id."""
    return _load(spark, source_dir, "org_loc")


def load_region_loc(spark, source_dir):
    """Location-to-region bridge, matched on the region id."""
    return _load(spark, source_dir, "region_loc")


def load_district_loc(spark, source_dir):
    """Location-to-district bridge, matched on the district id."""
    return _load(spark, source_dir, "district_loc")


def load_channel_loc(spark, source_dir):
    """Location-to-channel bridge, matched on the channel id."""
    return _load(spark, source_dir, "channel_loc")


def load_sales(spark, source_dir):
    """Sales line fact replayed from daily snapshots: corrected lines are
    updated, new lines inserted with derived keys, nothing is deleted."""
    return _load(spark, source_dir, "sales")


# ---------------------------------------------------------------------------
# Archived hierarchy loads
# ---------------------------------------------------------------------------


def hierarchy_area_feed(spark, source_dir) -> DataFrame:
    """Area level: distinct (chain, area) per snapshot, named 'Area <id>'."""
    h = read_table(spark, source_dir, "v_hier_district")
    return (
        h.select("CHAIN", "AREA", "SNAP_DT")
        .distinct()
        .select("CHAIN", F.col("AREA").alias("AREA_ID"), F.concat(F.lit("Area "), F.col("AREA").cast("string")).alias("AREA_DESC"), "SNAP_DT")
    )


def hierarchy_region_feed(spark, source_dir) -> DataFrame:
    """Region level: distinct (chain, area, region) per snapshot with the
    region's upper-cased name from the region feed of the same day."""
    h = read_table(spark, source_dir, "v_hier_district").select("CHAIN", "AREA", "REGION", "SNAP_DT").distinct()
    names = read_table(spark, source_dir, "v_region_tr").select(
        F.col("REGION_ID").alias("_rid"), F.upper("REGION_DESC").alias("REGION_NAME"), F.col("SNAP_DT").alias("_rdt")
    ).distinct()
    j = h.join(names, (h["REGION"] == names["_rid"]) & (h["SNAP_DT"] == names["_rdt"]), "left")
    return j.select("AREA", F.col("REGION").alias("REGION_ID"), "CHAIN", F.col("REGION_NAME").alias("REGION_DESC"), "SNAP_DT").distinct()


def hierarchy_district_feed(spark, source_dir) -> DataFrame:
    """District level: the hierarchy feed as it is, under the target's names."""
    h = read_table(spark, source_dir, "v_hier_district")
    return h.select(
        "CHAIN",
        "AREA",
        F.col("REGION").alias("REGION_ID"),
        F.col("DISTRICT").alias("DISTRICT_ID"),
        F.col("DISTRICT_NAME").alias("DISTRICT_DESC"),
        "SNAP_DT",
    )


def hierarchy_location_feed(spark, source_dir) -> DataFrame:
    """Location level: id, name and a Y/N stock-holding indicator."""
    loc = read_table(spark, source_dir, "v_location_tr")
    return loc.select(
        yes_no(F.col("LOC_IS_ACTIVE_FLG")).alias("STOCKHOLDING_IND"),
        F.col("LOC_ID").alias("LOCATION_ID"),
        F.col("LOC_NAME").alias("LOCATION_DESC"),
        "SNAP_DT",
    )


def _hier(spark, feed_df, spec):
    return replay(spark, feed_df, None, spec, new_run_dir(spark, "hier-" + spec.name.lower()))


def load_hierarchy_area(spark, source_dir):
    """Archived area load: only a name change updates (and reopens) a row."""
    return _hier(spark, hierarchy_area_feed(spark, source_dir), retail.HIER_AREA)


def load_hierarchy_region(spark, source_dir):
    """Archived region load with upper-cased names."""
    return _hier(spark, hierarchy_region_feed(spark, source_dir), retail.HIER_REGION)


def load_hierarchy_district(spark, source_dir):
    """Archived district load: a region move alone is not picked up."""
    return _hier(spark, hierarchy_district_feed(spark, source_dir), retail.HIER_DISTRICT)


def load_hierarchy_location(spark, source_dir):
    """Archived location load keyed on the location id."""
    return _hier(spark, hierarchy_location_feed(spark, source_dir), retail.HIER_LOCATION)


# ---------------------------------------------------------------------------
# One daily load against yesterday's table
# ---------------------------------------------------------------------------


def _first_table(spark, feed_df, feed, spec, label):
    """The table a load builds from the feed's first snapshot alone."""
    dates = snapshot_dates(feed_df)
    first = feed_df.where(F.col("SNAP_DT") == F.lit(dates[0]))
    return replay(spark, first, feed, spec, new_run_dir(spark, label), dates=dates[:1]), dates


def _day_two(spark, source_dir, name):
    feed, spec = retail.LOADS[name]
    feed_df = _feed(spark, source_dir, feed)
    target, dates = _first_table(spark, feed_df, feed, spec, f"{name}-day1")
    d = dates[1]
    source = load_source(feed_snapshot(feed_df, d), feed, spec)
    return target, source, spec, d


def scd1_merge(spark, source_dir):
    """Type-1 merge of the second location snapshot into the table built
    from the first, without closing; an ambiguous merge changes nothing."""
    target, source, spec, d = _day_two(spark, source_dir, "location")
    return merge_snapshot(target, source, spec, d, close=False).table


def soft_close_job(spark, source_dir):
    """Close the rows of the first day's location table whose id is absent
    from the second snapshot (``NOT IN`` semantics, closed rows restamped)."""
    target, source, spec, d = _day_two(spark, source_dir, "location")
    return soft_close(target, source, spec, d)


def dimension_sync(spark, source_dir):
    """One daily location load: merge, then close, against the same state."""
    target, source, spec, d = _day_two(spark, source_dir, "location")
    return merge_snapshot(target, source, spec, d, close=True).table


def bridge_sync(spark, source_dir):
    """One daily region-bridge load with the duplicate-match check first; a
    failed check leaves the table unchanged and is reported."""
    target, source, spec, d = _day_two(spark, source_dir, "region_loc")
    res = merge_snapshot(target, source, spec, d, close=True)
    if res.aborted:
        log.error("%s %s: load failed, %d rows have several changed matches", spec.name, d, res.n_ambiguous)
    return res.table


def fact_upsert(spark, source_dir):
    """One daily sales load: update changed lines, insert new ones with four
    derived keys, close nothing."""
    target, source, spec, d = _day_two(spark, source_dir, "sales")
    res = merge_touched(target, source, spec, d)
    if res.aborted:
        return target
    changes = materialize(res.changes, new_run_dir(spark, "sales-day2"))
    for c in res.cached:
        c.unpersist()
    return put_over(target, changes, spec)


def hierarchy_merge(spark, source_dir):
    """One archived district load against the first day's table."""
    feed_df = hierarchy_district_feed(spark, source_dir)
    spec = retail.HIER_DISTRICT
    target, dates = _first_table(spark, feed_df, None, spec, "hier-day1")
    source = load_source(feed_snapshot(feed_df, dates[1]), None, spec)
    return merge_snapshot(target, source, spec, dates[1]).table


def ambiguous_matches(spark, source_dir):
    """Target rows of the area bridge that two or more changed rows of the
    next snapshot would update (the condition that aborts the merge)."""
    target, source, spec, d = _day_two(spark, source_dir, "area")
    stats = snapshot_stats(source, spec)
    counts = changed_match_counts(target, source, spec, stats)
    tracked = list(spec.tracked)
    tm = target.withColumn("_mk", match_key(target, spec))
    r = counts.where(F.col("_n_changed") >= 2).select(
        *[F.col(c).alias(f"_r_{c}") for c in ["_mk"] + tracked], "_n_changed"
    )
    cond = [tm["_mk"] == r["_r__mk"]] + [tm[c].eqNullSafe(r[f"_r_{c}"]) for c in tracked]
    return tm.join(r, cond, "inner").select(
        "AREA_KEY", "LOC_ID", "AREA_ID", F.col("_n_changed").cast("bigint").alias("N_CHANGED")
    )


SURROGATE_KEY_SQL = """
WITH f AS (SELECT * FROM v_location_tr WHERE SNAP_DT = (SELECT min(SNAP_DT) FROM v_location_tr))
SELECT LOC_ID,
       (SELECT coalesce(max(LOC_ID), 0) FROM f WHERE LOC_ID >= 0) + RANK() OVER (ORDER BY LOC_ID ASC NULLS LAST) AS LOC_KEY
FROM f
"""


def surrogate_key(spark, source_dir):
    """Legacy keys for a first load: largest non-negative id + rank of id."""
    feed, spec = retail.LOADS["location"]
    feed_df = _feed(spark, source_dir, feed)
    d = snapshot_dates(feed_df)[0]
    src = load_source(feed_snapshot(feed_df, d), feed, spec).select("LOC_ID")
    base = src.agg(key_base(F.col("LOC_ID"))).collect()[0][0]
    return assign_keys(src, spec.keys, {"LOC_KEY": int(base)}).select("LOC_ID", "LOC_KEY")


SURROGATE_KEY_FROM_TARGET_SQL = """
WITH d AS (SELECT DISTINCT SNAP_DT FROM v_location_tr),
f AS (SELECT * FROM v_location_tr WHERE SNAP_DT = (SELECT min(SNAP_DT) FROM d)
      AND NOT EXISTS (SELECT 1 FROM v_location_tr x WHERE x.SNAP_DT = (SELECT min(SNAP_DT) FROM d)
                      AND (length(x.LOC_NAME) > 40 OR length(x.LOC_DESC) > 40))),
s AS (SELECT * FROM v_location_tr
      WHERE SNAP_DT = (SELECT min(SNAP_DT) FROM d WHERE SNAP_DT > (SELECT min(SNAP_DT) FROM d))),
t AS (SELECT LOC_ID,
             (SELECT coalesce(max(LOC_ID), 0) FROM f WHERE LOC_ID >= 0) + RANK() OVER (ORDER BY LOC_ID ASC NULLS LAST) AS LOC_KEY
      FROM f),
n AS (SELECT DISTINCT LOC_ID FROM s
      WHERE LOC_ID IS NOT NULL AND LOC_ID NOT IN (SELECT LOC_ID FROM t WHERE LOC_ID IS NOT NULL))
SELECT LOC_ID, (SELECT coalesce(max(LOC_KEY), 0) FROM t) + DENSE_RANK() OVER (ORDER BY LOC_ID) AS LOC_KEY FROM n
"""


def surrogate_key_from_target(spark, source_dir):
    """Keys for the second snapshot's new ids that continue from the
    target's largest key, so they never collide across loads."""
    target, source, spec, d = _day_two(spark, source_dir, "location")
    top = target.agg(F.coalesce(F.max("LOC_KEY"), F.lit(0))).collect()[0][0]
    new = source.select("LOC_ID").where(F.col("LOC_ID").isNotNull()).distinct()
    new = new.join(target.select("LOC_ID"), "LOC_ID", "left_anti")
    new = global_rank(new, "LOC_ID", out="_dr", dense=True)
    return new.select("LOC_ID", (F.lit(int(top)) + F.col("_dr")).cast("bigint").alias("LOC_KEY"))


# ---------------------------------------------------------------------------
# Corrected policy
# ---------------------------------------------------------------------------


def location_states_safe(spark, source_dir, label="loc-safe"):
    feed, spec = retail.LOADS["location"]
    feed_df = _feed(spark, source_dir, feed)
    return replay_states(
        spark,
        replay,
        feed_df,
        feed,
        spec,
        new_run_dir(spark, label),
        policy=Policy.safe(),
        key_cols=["LOC_ID"],
        rank_cols=["LOC_ID"],
    )


def dimension_sync_safe(spark, source_dir):
    """Location dimension under the corrected policy: null-safe change
    detection, reopening, stable non-colliding keys, first end time kept,
    NULL and conflicting source ids quarantined."""
    return location_states_safe(spark, source_dir)[1]


def bridge_sync_safe(spark, source_dir):
    """Area bridge under the corrected policy, matched and closed on the
    (location, area) pair so reruns neither abort nor swap locations."""
    feed, spec = retail.AREA, retail.SAFE_AREA_LU
    return replay(
        spark,
        _feed(spark, source_dir, feed),
        feed,
        spec,
        new_run_dir(spark, "area-safe"),
        policy=Policy.safe(),
        key_cols=["LOC_ID", "AREA_ID"],
        rank_cols=["AREA_ID", "LOC_ID"],
    )


def fact_upsert_safe(spark, source_dir):
    """Sales fact under the corrected policy, with location keys looked up
    in the corrected location dimension of the same day."""
    states, _ = location_states_safe(spark, source_dir, "loc-safe-for-fact")
    sales = _feed(spark, source_dir, retail.SALES)
    return replay_fact_safe(spark, sales, states, new_run_dir(spark, "sales-safe"))


def sales_restatement(spark, source_dir):
    """How did each load restate the sales of each business day?  One row per
    load and day with lines in the fact: its totals after the load, and the
    lines that the load inserted or corrected."""
    locations, _ = location_states_safe(spark, source_dir, "loc-safe-for-restatement")
    sales = _feed(spark, source_dir, retail.SALES)
    run_dir, states = new_run_dir(spark, "sales-restated"), {}
    _, refused = store_fact_safe(spark, sales, locations, run_dir, states.__setitem__)
    parts = []
    for d, after in sorted(states.items()):
        rows = after.select("BUSINESS_DT", "SALES_AMOUNT", F.lit(None).cast("string").alias(CHANGE))
        if d not in refused:
            # What the load wrote are its new and corrected lines.
            loaded = read_changes(spark, fact_folder(run_dir, d), retail.DWH_SALES_TXN_MASTER.schema_ddl())
            rows = rows.unionByName(loaded.select("BUSINESS_DT", F.lit(None).cast("double").alias("SALES_AMOUNT"), CHANGE))
        parts.append(
            rows.groupBy(F.lit(d).alias("SNAP_DT"), "BUSINESS_DT").agg(
                F.count_if(F.col(CHANGE).isNull()).alias("N_LINES"),
                F.coalesce(F.sum("SALES_AMOUNT"), F.lit(0.0)).alias("AMOUNT"),
                F.count_if(F.col(CHANGE) == "I").alias("N_NEW"),
                F.count_if(F.col(CHANGE) == "U").alias("N_CORRECTED"),
            )
        )
    if not parts:
        return empty_frame(spark, "SNAP_DT date, BUSINESS_DT timestamp_ntz, N_LINES bigint, AMOUNT double, N_NEW bigint, N_CORRECTED bigint")
    return reduce(DataFrame.unionByName, parts)


def fact_location_lookup(spark, source_dir):
    """Location keys of the latest sales snapshot resolved in the corrected
    location dimension (closed rows still resolve)."""
    final = dimension_sync_safe(spark, source_dir)
    sales = _feed(spark, source_dir, retail.SALES)
    last = snapshot_dates(sales)[-1]
    lines = feed_snapshot(sales, last).select("TXN_ID", "ITEM_ID", "LOC_ID")
    dim = final.select(F.col("LOC_ID").alias("_d"), "LOC_KEY")
    return lines.join(dim, lines["LOC_ID"] == dim["_d"], "left").select("TXN_ID", "ITEM_ID", "LOC_ID", "LOC_KEY")


def area_totals(fact: DataFrame, areas: DataFrame) -> DataFrame:
    """Sales per business day and area, from distinct (LOC_ID, AREA_ID) pairs.
    The pairs are sent to the lines, which stay where they are."""
    return fact.join(broadcast_if_few(areas), "LOC_ID", "left").groupBy("BUSINESS_DT", "AREA_ID").agg(
        F.count(F.lit(1)).alias("N_LINES"),
        F.sum("SALES_AMOUNT").alias("AMOUNT"),
        F.sum("SALES_QUANTITY").alias("QUANTITY"),
        F.coalesce(F.sum("SALES_DISCOUNT"), F.lit(0.0)).alias("DISCOUNT"),
    )


def sales_by_area_day(spark, source_dir):
    """Corrected sales fact rolled up to area and business day through the
    latest location-to-area bridge; lines without an area count under NULL."""
    fact = fact_upsert_safe(spark, source_dir)
    area = read_table(spark, source_dir, "v_area_tr")
    last = feed_snapshot(area, snapshot_dates(area)[-1])
    return area_totals(fact, last.select("LOC_ID", "AREA_ID").dropna().distinct())


def fact_rollup_by_channel(spark, source_dir):
    """Corrected sales fact rolled up to channel and business day.  A line
    counts under every channel of its location in the latest bridge, or under
    NULL if it has none."""
    fact = fact_upsert_safe(spark, source_dir)
    bridge = read_table(spark, source_dir, "v_channel_loc")
    channels = (
        feed_snapshot(bridge, snapshot_dates(bridge)[-1]).where("LOC_ID is not null and CHANNEL_ID is not null").select("LOC_ID", "CHANNEL_ID").distinct()
    )
    # Many lines share a location: sum them before they meet its channels.
    names = ["AMOUNT", "QUANTITY", "COST", "DISCOUNT"]
    by_location = fact.groupBy("BUSINESS_DT", "LOC_ID").agg(F.count("*").alias("N_LINES"), *[F.sum(f"SALES_{n}").alias(n) for n in names])
    return (
        by_location.join(channels, "LOC_ID", "left")
        .groupBy("BUSINESS_DT", "CHANNEL_ID")
        .agg(F.sum("N_LINES").alias("N_LINES"), *[F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n in names])
    )


def key_stability_check(spark, source_dir):
    """Laws of the corrected location load, one row per violation: a key
    that changed for an id, a key shared by two ids, or a change made by
    loading the latest snapshot a second time.  A correct load gives none."""
    feed, spec = retail.LOADS["location"]
    feed_df = _feed(spark, source_dir, feed)
    states, final = location_states_safe(spark, source_dir, "loc-laws")
    dates = sorted(states)
    history = None
    for d in dates:
        s = states[d].select(F.lit(d).alias("SNAP_DT"), "LOC_ID", "LOC_KEY")
        history = s if history is None else history.unionByName(s)
    out = []
    if history is not None:
        # an id whose key differs from its key in an earlier state
        first = history.groupBy("LOC_ID").agg(F.min_by("LOC_KEY", "SNAP_DT").alias("OLD_KEY"))
        moved = history.join(first, "LOC_ID").where(F.col("LOC_KEY") != F.col("OLD_KEY"))
        out.append(moved.select("SNAP_DT", "LOC_ID", "OLD_KEY", F.col("LOC_KEY").alias("NEW_KEY")))
        # two ids sharing a key in one state
        shared = history.groupBy("SNAP_DT", "LOC_KEY").agg(F.count_distinct("LOC_ID").alias("n")).where("n > 1")
        both = history.join(shared.drop("n"), ["SNAP_DT", "LOC_KEY"])
        out.append(both.select("SNAP_DT", "LOC_ID", F.col("LOC_KEY").alias("OLD_KEY"), F.col("LOC_KEY").alias("NEW_KEY")))
        # reloading the latest snapshot changes nothing
        last = dates[-1]
        from starload.operators.merge import sync_safe

        src = load_source(feed_snapshot(feed_df, last), feed, spec)
        again, _ = sync_safe(final, src, spec, last, ["LOC_ID"], ["LOC_ID"], Policy.safe())
        diff = again.exceptAll(final).select("LOC_ID", "LOC_KEY").unionByName(
            final.exceptAll(again).select("LOC_ID", "LOC_KEY")
        )
        prev = final.select("LOC_ID", F.col("LOC_KEY").alias("OLD_KEY"))
        nowk = again.select(F.col("LOC_ID").alias("_id"), F.col("LOC_KEY").alias("NEW_KEY"))
        changed_ids = diff.select("LOC_ID").distinct()
        rerun = (
            changed_ids.join(prev, "LOC_ID", "left")
            .join(nowk, changed_ids["LOC_ID"].eqNullSafe(nowk["_id"]), "left")
            .select(F.lit(last).alias("SNAP_DT"), "LOC_ID", "OLD_KEY", "NEW_KEY")
        )
        out.append(rerun)
    if not out:
        return empty_frame(spark, "SNAP_DT date, LOC_ID bigint, OLD_KEY bigint, NEW_KEY bigint")
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def open_rows_match_snapshot(spark, source_dir):
    """Open rows of the corrected location table against the accepted rows
    of the latest snapshot, attribute for attribute; one row per
    difference, naming the side that holds the row."""
    from starload.operators.merge import accept_snapshot

    feed, spec = retail.LOADS["location"]
    feed_df = _feed(spark, source_dir, feed)
    final = dimension_sync_safe(spark, source_dir)
    last = snapshot_dates(feed_df)[-1]
    src = load_source(feed_snapshot(feed_df, last), feed, spec)
    accepted, quarantined = accept_snapshot(src, ["LOC_ID"])
    q = quarantined.select("LOC_ID").where(F.col("LOC_ID").isNotNull()).distinct()
    cols = spec.data_names
    open_rows = final.where(~F.col("REC_CLOSE_FLG")).select(*cols).join(q, "LOC_ID", "left_anti")
    snap_rows = accepted.select(*cols)
    table_only = open_rows.exceptAll(snap_rows).select(F.lit("TABLE").alias("SIDE"), "LOC_ID")
    snap_only = snap_rows.exceptAll(open_rows).select(F.lit("SNAPSHOT").alias("SIDE"), "LOC_ID")
    return table_only.unionByName(snap_only).distinct()


def _accepted_location_days(spark, source_dir) -> DataFrame:
    """The location feed, typed, without the snapshots that are rejected whole
    for an over-long text."""
    from starload.operators.conform import ShapeError, cast_to

    feed, spec = retail.LOADS["location"]
    feed_df = _feed(spark, source_dir, feed)
    data_cols = [c for c in feed_df.columns if c != "SNAP_DT"]
    if len(data_cols) != len(feed.names):
        raise ShapeError(f"expecting {len(feed.names)} columns but got {len(data_cols)}")
    bound = feed_df.where(F.col("SNAP_DT").isNotNull()).select(
        "SNAP_DT", *[F.col(c).alias(n) for c, n in zip(data_cols, feed.names)]
    )
    typed = cast_to(bound, feed, carry=("SNAP_DT",)).toDF("SNAP_DT", *spec.data_names)
    return _without_refused_days(typed, "LOC_NAME", "LOC_DESC")


def _without_refused_days(rows: DataFrame, *texts: str) -> DataFrame:
    """``rows`` of the days on which no text exceeds 40 characters.  Refused
    days are no more than the calendar has, so they are broadcast."""
    too_long = reduce(lambda a, b: a | b, [text_too_long(F.col(c), 40) for c in texts])
    return rows.join(F.broadcast(rows.where(too_long).select("SNAP_DT").distinct()), "SNAP_DT", "left_anti")


def location_quarantine(spark, source_dir):
    """Rows the corrected location load sets aside, per snapshot, with the
    reason: a NULL id, or an id carried by two or more differing rows.
    Exact repeats are counted once, as the load counts them.

    Every snapshot is typed and split in one pass keyed on (SNAP_DT,
    LOC_ID), so the plan does not grow with the snapshot history."""
    from starload.operators.merge import accept_snapshot

    typed = _accepted_location_days(spark, source_dir)
    _, quarantined = accept_snapshot(typed, ["SNAP_DT", "LOC_ID"])
    reason = F.when(F.col("LOC_ID").isNull(), F.lit("NULL id")).otherwise(F.lit("conflicting rows"))
    return quarantined.select("SNAP_DT", *retail.DWH_LOCATION_LU.data_names, reason.alias("REASON"))


def location_history(spark, source_dir):
    """Every version of each location with the period in which it held.

    A version begins when the id appears, returns or changes, and ends when
    the next one begins or the id leaves the feed.  Days on which the id has a
    NULL or differing rows say nothing about it, nor do rejected snapshots.
    """
    attributes = [c for c in retail.DWH_LOCATION_LU.data_names if c != "LOC_ID"]
    typed = _accepted_location_days(spark, source_dir)
    days = [r[0] for r in typed.select("SNAP_DT").distinct().orderBy("SNAP_DT").collect()]
    if not days:
        columns = [f"{c} {t}" for c, t in retail.DWH_LOCATION_LU.data]
        return empty_frame(spark, ", ".join([*columns, "VALID_FROM timestamp_ntz", "VALID_TO timestamp_ntz"]))
    calendar = F.array(*[F.lit(d) for d in days])
    value = F.struct(*attributes)
    seen = (
        typed.where("LOC_ID is not null")
        .groupBy("LOC_ID", "SNAP_DT")
        .agg(F.min(value).alias("value"), (F.min(value) == F.max(value)).alias("clear"))
        .withColumn("day", F.array_position(calendar, F.col("SNAP_DT")))
    )
    # A stay is a run of days without a gap.  One id has a row a day at most.
    by_day = Window.partitionBy("LOC_ID").orderBy("day")
    seen = seen.withColumn("stay", F.col("day") - F.row_number().over(by_day))
    seen = seen.withColumn("left_on", F.max("day").over(Window.partitionBy("LOC_ID", "stay")) + 1).where("clear")
    running = F.lag(F.struct("stay", "value")).over(by_day)
    starts = seen.withColumn("same", F.coalesce(running == F.struct("stay", "value"), F.lit(False))).where("not same")
    ends_on = F.least(F.lead("day").over(by_day), "left_on")

    def midnight(day):
        return F.get(calendar, (day - 1).cast("int")).cast("timestamp_ntz")

    return starts.select(
        "LOC_ID", "value.*", midnight(F.col("day")).alias("VALID_FROM"), F.coalesce(midnight(ends_on), open_end()).alias("VALID_TO")
    )


#: Level, its table, and its columns for the id and the name.
HIERARCHY = [
    ("AREA", retail.HIER_AREA, hierarchy_area_feed, "AREA_ID", "AREA_DESC"),
    ("REGION", retail.HIER_REGION, hierarchy_region_feed, "REGION_ID", "REGION_DESC"),
    ("DISTRICT", retail.HIER_DISTRICT, hierarchy_district_feed, "DISTRICT_ID", "DISTRICT_DESC"),
    ("LOCATION", retail.HIER_LOCATION, hierarchy_location_feed, "LOCATION_ID", "LOCATION_DESC"),
]


def hierarchy_sync_safe(spark, source_dir):
    """All four hierarchy levels under the corrected policy: any changed
    attribute updates a row, so a district that only moves to another region
    arrives.  Days with a name over 40 characters change nothing."""
    levels = []
    for level, spec, feed_of, key, name in HIERARCHY:
        spec = replace(spec, tracked=tuple(c for c in spec.data_names if c != key), updated=())
        feed = _without_refused_days(feed_of(spark, source_dir), name)
        table = replay(spark, feed, None, spec, new_run_dir(spark, f"hier-safe-{level.lower()}"), policy=Policy.safe())

        def parent(column, kind):
            return (F.col(column) if column in spec.tracked else F.lit(None)).cast(kind).alias(column)

        levels.append(
            table.select(
                F.lit(level).alias("LEVEL"),
                F.col(spec.keys[0].name).alias("NODE_KEY"),
                F.col(key).alias("NODE_ID"),
                F.col(name).alias("NODE_DESC"),
                parent("CHAIN", "bigint"),
                parent("AREA", "bigint"),
                parent("REGION_ID", "bigint"),
                parent("STOCKHOLDING_IND", "string"),
                *retail.AUDIT,
            )
        )
    return reduce(DataFrame.unionByName, levels)
