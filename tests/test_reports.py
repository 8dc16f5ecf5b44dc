"""Sales reports against plain Python versions of the same sums."""

from collections import Counter
from itertools import combinations

import pytest

from starload.plans import jobs, reports
from starload.sources.tables import read_table


def test_items_bought_together(spark, monkeypatch):
    baskets = {1: [1, 2, 3], 2: [2, 3], 3: [3], 4: list(range(1, 40)), 5: [7, 2]}
    lines = spark.createDataFrame([(t, i) for t, items in baskets.items() for i in items], "TXN_ID long, ITEM_ID long")
    both = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    single = Counter(i for items in baskets.values() for i in items)
    want = {p: (n, single[p[0]], single[p[1]], n * 5 / (single[p[0]] * single[p[1]])) for p, n in both.items()}
    for at_once in (reports.BASKET_SLICE, 4):
        monkeypatch.setattr(reports, "BASKET_SLICE", at_once)
        rows = reports.bought_together(lines).collect()
        assert len(rows) == len(want)
        assert {(r["ITEM_A"], r["ITEM_B"]): tuple(r)[2:] for r in rows} == want
    assert reports.bought_together(lines.where("false")).count() == 0


def test_pairs_of_the_sales_feed(spark, data_root):
    src = f"{data_root}/odd"
    baskets = {}
    for r in jobs.fact_upsert_safe(spark, src).where("SALES_QUANTITY > 0").collect():
        baskets.setdefault(r["TXN_ID"], set()).add(r["ITEM_ID"])
    both = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    assert {(r["ITEM_A"], r["ITEM_B"]): r["N_BOTH"] for r in reports.item_affinity(spark, src).collect()} == both


def test_hierarchy_totals_count_each_line_once(spark, data_root):
    src = f"{data_root}/odd"

    def last(name):
        rows = read_table(spark, src, name).collect()
        return [r for r in rows if r["SNAP_DT"] == max(x["SNAP_DT"] for x in rows)]

    paths = {}
    for r in last("v_hier_district"):
        ids = (r["CHAIN"], r["AREA"], r["REGION"], r["DISTRICT"])
        if None not in ids:
            paths.setdefault(r["DISTRICT"], set()).add(ids)
    nodes = {}
    for r in last("v_district_loc"):
        for ids in paths.get(r["DISTRICT_ID"], ()):
            nodes.setdefault(r["LOC_ID"], set()).update(ids[: k + 1] + (None,) * (3 - k) for k in range(4))
    want = {}
    for r in jobs.fact_upsert_safe(spark, src).collect():
        for ids in {(None,) * 4} | (nodes.get(r["LOC_ID"], set()) if r["LOC_ID"] is not None else set()):
            sums = want.setdefault((r["BUSINESS_DT"], *ids), [0] * 5)
            for i, v in enumerate([1, r["SALES_AMOUNT"], r["SALES_QUANTITY"], r["SALES_COST"], r["SALES_DISCOUNT"]]):
                sums[i] += v or 0
    rows = reports.sales_by_hierarchy(spark, src).collect()
    got = {(r["BUSINESS_DT"], r["CHAIN"], r["AREA"], r["REGION"], r["DISTRICT"]): list(tuple(r)[6:]) for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    depth = {"TOTAL": 0, "CHAIN": 1, "AREA": 2, "REGION": 3, "DISTRICT": 4}
    assert all(sum(r[n] is not None for n in reports.LEVELS) == depth[r["LEVEL"]] for r in rows)


def test_area_totals_leave_the_lines_in_place(spark):
    # made-up lines and areas: a location in two areas, one in none, and no location
    lines = [("d1", 1, 2.0, 1.0, None), ("d1", 1, 3.0, 1.0, 0.5), ("d1", 2, 4.0, 1.0, None), ("d2", None, None, 1.0, None)]
    fact = spark.createDataFrame(lines, "BUSINESS_DT string, LOC_ID long, SALES_AMOUNT double, SALES_QUANTITY double, SALES_DISCOUNT double")
    areas = spark.createDataFrame([(1, 7), (1, 8)], "LOC_ID long, AREA_ID long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = jobs.area_totals(fact, areas)
        assert "BroadcastHashJoin" in got._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in got.collect()} == {
            ("d1", 7, 2, 5.0, 2.0, 0.5), ("d1", 8, 2, 5.0, 2.0, 0.5), ("d1", None, 1, 4.0, 1.0, 0.0), ("d2", None, 1, None, 1.0, 0.0),
        }
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
