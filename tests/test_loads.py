"""Daily loads replayed in Spark against the row-by-row models."""

from dataclasses import replace

import pytest

from brute import as_rows, canon, legacy_merge, norm, safe_merge
from feeds import as_of, read, sales_work_rows, snapshots, too_long
from starload import session
from starload.operators.merge import empty_table, merge_touched, soft_close
from starload.plans import jobs, retail
from starload.session import materialize, new_run_dir

LOAD_JOBS = {
    "location": jobs.load_location,
    "region": jobs.load_region,
    "district": jobs.load_district,
    "channel": jobs.load_channel,
    "area": jobs.load_area,
    "org_loc": jobs.load_org_loc,
    "region_loc": jobs.load_region_loc,
    "district_loc": jobs.load_district_loc,
    "channel_loc": jobs.load_channel_loc,
    "sales": jobs.load_sales,
}


def legacy_replay(snaps, spec, limits, work=None):
    state = []
    for d, rows in snaps:
        if too_long(rows, limits):
            continue
        if work:
            rows = work(rows)
        nxt = legacy_merge(
            state, rows, match=spec.match_on[0], tracked=spec.tracked, updated=spec.update_columns,
            keys=[(k.name, k.rank_on, k.dense) for k in spec.keys], as_of=as_of(d), flag=spec.flag,
            reopen_on_change=spec.reopen_on_change, close=spec.close_missing,
            concat=spec.match_on if spec.concat_match else None, derived=spec.derived,
        )
        if nxt is not None:
            state = nxt
    return state


def check(got_df, want, cols):
    got = as_rows(got_df.toPandas())
    a, b = canon(got, cols), canon(want, cols)
    assert len(a) == len(b)
    assert a == b, (set(a) - set(b), set(b) - set(a))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(LOAD_JOBS))
def test_legacy_load(spark, data_root, name, scale):
    src = f"{data_root}/{scale}"
    feed, spec = retail.LOADS[name]
    snaps = snapshots(read(src, feed.name.lower()), spec.data_names)
    limits = {spec.data_names[feed.names.index(c)]: n for c, n in feed.text_limits}
    want = legacy_replay(snaps, spec, limits, sales_work_rows if name == "sales" else None)
    check(LOAD_JOBS[name](spark, src), want, spec.layout)


def _hier_feed(src, which):
    import pandas as pd

    from brute import isnull

    h = read(src, "v_hier_district")
    if which == "area":
        f = h[["CHAIN", "AREA", "SNAP_DT"]].drop_duplicates()
        return pd.DataFrame(
            {"CHAIN": f.CHAIN, "AREA_ID": f.AREA,
             "AREA_DESC": [None if isnull(a) else "Area %d" % a for a in f.AREA], "SNAP_DT": f.SNAP_DT}
        )
    if which == "district":
        return h.rename(columns={"REGION": "REGION_ID", "DISTRICT": "DISTRICT_ID", "DISTRICT_NAME": "DISTRICT_DESC"})[
            ["CHAIN", "AREA", "REGION_ID", "DISTRICT_ID", "DISTRICT_DESC", "SNAP_DT"]
        ]
    if which == "location":
        loc = read(src, "v_location_tr")
        ind = [None if isnull(x) else ("Y" if x else "N") for x in loc.LOC_IS_ACTIVE_FLG]
        return pd.DataFrame({"STOCKHOLDING_IND": ind, "LOCATION_ID": loc.LOC_ID, "LOCATION_DESC": loc.LOC_NAME, "SNAP_DT": loc.SNAP_DT})
    r = read(src, "v_region_tr")
    r["REGION_NAME"] = r.REGION_DESC.str.upper()
    r = r[r.REGION_ID.notna()][["REGION_ID", "REGION_NAME", "SNAP_DT"]].drop_duplicates()
    g = h[["CHAIN", "AREA", "REGION", "SNAP_DT"]].drop_duplicates()
    m = g.merge(r, left_on=["REGION", "SNAP_DT"], right_on=["REGION_ID", "SNAP_DT"], how="left")
    return pd.DataFrame(
        {"AREA": m.AREA, "REGION_ID": m.REGION, "CHAIN": m.CHAIN, "REGION_DESC": m.REGION_NAME, "SNAP_DT": m.SNAP_DT}
    ).drop_duplicates()


HIER = {
    "area": (jobs.load_hierarchy_area, retail.HIER_AREA),
    "region": (jobs.load_hierarchy_region, retail.HIER_REGION),
    "district": (jobs.load_hierarchy_district, retail.HIER_DISTRICT),
    "location": (jobs.load_hierarchy_location, retail.HIER_LOCATION),
}


@pytest.mark.parametrize("which", sorted(HIER))
def test_hierarchy_load(spark, data_root, which):
    src = f"{data_root}/odd"
    job, spec = HIER[which]
    snaps = snapshots(_hier_feed(src, which), spec.data_names)
    want = legacy_replay(snaps, spec, {})
    check(job(spark, src), want, spec.layout)


@pytest.mark.parametrize("which", ["location", "area"])
def test_safe_sync(spark, data_root, which):
    src = f"{data_root}/odd"
    if which == "location":
        spec, key, rank, table, job = retail.DWH_LOCATION_LU, ["LOC_ID"], ["LOC_ID"], "v_location_tr", jobs.dimension_sync_safe
        limits = {"LOC_NAME": 40, "LOC_DESC": 40}
    else:
        spec, key, rank, table, job = retail.SAFE_AREA_LU, ["LOC_ID", "AREA_ID"], ["AREA_ID", "LOC_ID"], "v_area_tr", jobs.bridge_sync_safe
        limits = {"AREA_DESC": 40}
    state = []
    for d, rows in snapshots(read(src, table), spec.data_names):
        if too_long(rows, limits):
            continue
        state = safe_merge(state, rows, key=key, tracked=spec.tracked, data=spec.data_names,
                           key_name=spec.keys[0].name, rank_cols=rank, as_of=as_of(d))
    check(job(spark, src), state, spec.layout)


def soft_closed(table, rows, d):
    """``table`` with the rows closed whose id is NOT IN the snapshot."""
    ids = [norm(r["LOC_ID"]) for r in rows]
    gone = {r["LOC_ID"] for r in table if None not in ids and norm(r["LOC_ID"]) is not None and norm(r["LOC_ID"]) not in ids}
    return [r | {"REC_CLOSE_FLG": True, "REC_END_TS": as_of(d)} if r["LOC_ID"] in gone or not ids else r for r in table]


SINGLE_DAYS = {
    "scd1_merge": (jobs.scd1_merge, "location"),
    "dimension_sync": (jobs.dimension_sync, "location"),
    "soft_close": (jobs.soft_close_job, "location"),
    "bridge_sync": (jobs.bridge_sync, "region_loc"),
    "fact_upsert": (jobs.fact_upsert, "sales"),
    "hierarchy_merge": (jobs.hierarchy_merge, None),
}


@pytest.mark.parametrize("which", sorted(SINGLE_DAYS))
def test_single_day_loads(spark, data_root, which):
    """The one-day jobs equal one legacy step over the first day's table."""
    src = f"{data_root}/sf0.001"
    job, name = SINGLE_DAYS[which]
    if name:
        feed, spec = retail.LOADS[name]
        table, limits = read(src, feed.name.lower()), {spec.data_names[feed.names.index(c)]: n for c, n in feed.text_limits}
    else:
        spec, table, limits = retail.HIER_DISTRICT, _hier_feed(src, "district"), {}
    snaps = snapshots(table, spec.data_names)[:2]
    work = sales_work_rows if name == "sales" else None
    day1 = legacy_replay(snaps[:1], spec, limits, work)
    if which == "soft_close":
        want = soft_closed(day1, snaps[1][1], snaps[1][0])
    else:
        want = legacy_replay(snaps, replace(spec, close_missing=False) if which == "scd1_merge" else spec, limits, work)
    check(job(spark, src), want, spec.layout)
    # The bridge's load is refused, as its groups have many locations, and a NULL
    # id in the location snapshot keeps all rows open.
    assert (canon(want, spec.layout) == canon(day1, spec.layout)) == (which in ("bridge_sync", "soft_close"))


def test_soft_close_without_null_ids(spark, data_root):
    src = f"{data_root}/sf0.001"
    feed, spec = retail.LOADS["location"]
    feed_df = spark.read.parquet(f"{src}/{feed.name.lower()}.parquet").where("LOC_ID IS NOT NULL")
    snaps = snapshots(feed_df.toPandas(), spec.data_names)[:2]
    day1 = legacy_replay(snaps[:1], spec, {})
    target = jobs.replay(spark, feed_df, feed, spec, new_run_dir(spark, "closing"), stop_after=1)
    source = jobs.load_source(jobs.feed_snapshot(feed_df, snaps[1][0]), feed, spec).where("LOC_ID % 3 != 0")
    want = soft_closed(day1, [r for r in snaps[1][1] if r["LOC_ID"] % 3], snaps[1][0])
    check(soft_close(target, source, spec, snaps[1][0]), want, spec.layout)
    assert canon(want, spec.layout) != canon(day1, spec.layout)


def test_many_known_lines_meet_the_snapshot_once(spark, tmp_path, monkeypatch):
    spec, day = retail.DWH_SALES_TXN_MASTER, "TIMESTAMP_NTZ'2025-06-01 00:00:00'"

    def lines(name, rows):  # made-up sales lines
        ddl = "TXN_ID long, ITEM_ID long, LOC_ID long, SALES_AMOUNT double"
        df = spark.createDataFrame(rows, ddl).selectExpr(
            f"{day} AS TXN_DT", f"{day} AS BUSINESS_DT", "TXN_ID", "ITEM_ID", "LOC_ID", "'s' AS TXN_TYP", "SALES_AMOUNT",
            "1D AS SALES_QUANTITY", "2D AS SALES_COST", "CAST(NULL AS double) AS SALES_DISCOUNT",
        )
        return materialize(df, str(tmp_path / name))

    first = lines("first", [(1, 10, 5, 1.0), (2, 10, 5, 1.0), (3, 11, 6, 1.0)])
    second = lines("second", [(1, 10, 5, 1.0), (2, 10, 5, 9.0), (4, 12, None, 1.0), (4, 13, 5, 1.0), (None, 12, 6, 1.0), (None, 12, 6, 1.0)])
    target = materialize(merge_touched(empty_table(spark, spec), first, spec, "2025-06-01 00:00:00").table, str(tmp_path / "table"))
    few = merge_touched(target, second, spec, "2025-06-02 00:00:00").changes
    want = sorted(map(str, few.collect()))
    assert len(want) == 5
    monkeypatch.setattr(session, "FEW_ROWS", 0)
    many = merge_touched(target, second, spec, "2025-06-02 00:00:00").changes
    assert sorted(map(str, many.collect())) == want
    # What is read and moved from here on is the stored result of that meeting.
    assert not [f for f in many.inputFiles() if "/second/" in f]
