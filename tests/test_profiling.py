"""Profiling and change-analysis jobs against direct pandas/DuckDB checks."""

import pyarrow as pa
import pyarrow.parquet as pq

from brute import isnull, norm
from feeds import read
from helpers import duck_rows
from starload.plans import jobs, profiling


def test_cardinality_within_bound(spark, data_root):
    src = f"{data_root}/sf0.01"
    got = profiling.feed_cardinality_approx(spark, src).toPandas()
    exact, _ = duck_rows(src, """
        SELECT SNAP_DT, LOC_ID, count(*) AS N, count(DISTINCT TXN_ID) AS T, count(DISTINCT ITEM_ID) AS I
        FROM v_sales_txn_day GROUP BY ALL""")
    ex = {(r["SNAP_DT"], r["LOC_ID"]): r for r in exact}
    assert len(got) == len(ex)
    for r in got.to_dict("records"):
        e = ex[(r["SNAP_DT"], norm(r["LOC_ID"]))]
        assert r["N_ROWS"] == e["N"]
        for est, true in ((r["TXN_EST"], e["T"]), (r["ITEM_EST"], e["I"])):
            if true <= 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_quantiles_within_rank_error(spark, data_root):
    src = f"{data_root}/sf0.01"
    got = profiling.sales_quantile_approx(spark, src).toPandas()
    s = read(src, "v_sales_txn_day")
    for r in got.to_dict("records"):
        a = s[(s.SNAP_DT == r["SNAP_DT"]) & s.SALES_AMOUNT.notna()].SALES_AMOUNT.sort_values().tolist()
        n = len(a)
        assert r["N_AMOUNTS"] == n
        for q, v in ((0.5, r["P50"]), (0.99, r["P99"])):
            ranks = [i + 1 for i, x in enumerate(a) if x == v]
            assert ranks, v
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n


def _distinct_sets(df, keys, values):
    out = {}
    for rec in df.to_dict("records"):
        k = tuple(norm(rec[c]) for c in keys)
        out.setdefault(k, set()).add(tuple(norm(rec[c]) for c in values))
    return out


def test_snapshot_diff(spark, data_root):
    src = f"{data_root}/odd"
    loc = read(src, "v_location_tr")
    loc = loc[loc.LOC_ID.notna()]
    values = [c for c in loc.columns if c not in ("SNAP_DT", "LOC_ID")]
    dates = sorted(loc.SNAP_DT.unique())
    want = set()
    for p, d in zip(dates, dates[1:]):
        a = _distinct_sets(loc[loc.SNAP_DT == p], ["LOC_ID"], values)
        b = _distinct_sets(loc[loc.SNAP_DT == d], ["LOC_ID"], values)
        for k in set(a) | set(b):
            kind = "I" if k not in a else "D" if k not in b else ("U" if a[k] != b[k] else None)
            if kind:
                want.add((d, k[0], kind))
    got = {(r.SNAP_DT, r.LOC_ID, r.CHANGE_TYPE) for r in profiling.snapshot_diff(spark, src).collect()}
    assert got == want


def test_sales_corrections(spark, data_root):
    src = f"{data_root}/odd"
    s = read(src, "v_sales_txn_day")
    s = s[s.TXN_ID.notna() & s.ITEM_ID.notna()]
    values = ["TXN_DT", "BUSINESS_DT", "LOC_ID", "TXN_TYP", "SALES_AMOUNT", "SALES_QUANTITY", "SALES_COST", "SALES_DISCOUNT"]
    sets = _distinct_sets(s, ["TXN_ID", "ITEM_ID", "SNAP_DT"], values)
    by_line = {}
    for (t, i, d), v in sets.items():
        by_line.setdefault((t, i), []).append((d, v))
    want = set()
    for (t, i), seq in by_line.items():
        seq.sort(key=lambda x: x[0])
        for (pd_, pv), (d, v) in zip(seq, seq[1:]):
            if pv != v:
                want.add((t, i, d, pd_))
    got = {(r.TXN_ID, r.ITEM_ID, r.SNAP_DT, r.PREV_SNAP_DT) for r in profiling.sales_corrections(spark, src).collect()}
    assert got == want


def test_feed_validation(spark, data_root):
    src = f"{data_root}/odd"
    got = {(r.FEED, r.SNAP_DT): r for r in profiling.feed_validation(spark, src).collect()}
    for feed, ids in profiling.FEED_IDS.items():
        df = read(src, feed)
        schema = pq.read_schema(f"{src}/{feed}.parquet")
        texts = [f.name for f in schema if pa.types.is_string(f.type) or pa.types.is_large_string(f.type)]
        for d in sorted(df.SNAP_DT.unique()):
            part = df[df.SNAP_DT == d].drop(columns="SNAP_DT")
            rows = [tuple(norm(v) for v in r) for r in part.itertuples(index=False)]
            cols = list(part.columns)
            null_id = sum(1 for r in rows if any(r[cols.index(c)] is None for c in ids))
            neg = sum(1 for r in rows if any(r[cols.index(c)] is not None and r[cols.index(c)] < 0 for c in ids))
            distinct = set(rows)
            per_id = {}
            for r in distinct:
                k = tuple(r[cols.index(c)] for c in ids)
                if all(x is not None for x in k):
                    per_id[k] = per_id.get(k, 0) + 1
            too_long = sum(
                1 for r in rows
                if any(r[cols.index(c)] is not None and len(r[cols.index(c)]) > (5 if c == "TXN_TYP" else 40) for c in texts)
            )
            g = got[(feed, d)]
            assert (g.N_ROWS, g.N_NULL_ID, g.N_NEG_ID, g.N_EXTRA_COPIES, g.N_CONFLICT_IDS, g.N_TOO_LONG) == (
                len(rows), null_id, neg, len(rows) - len(distinct), sum(1 for v in per_id.values() if v > 1), too_long
            ), feed


def test_corrected_load_laws(spark, data_root):
    src = f"{data_root}/odd"
    assert jobs.key_stability_check(spark, src).count() == 0
    assert jobs.open_rows_match_snapshot(spark, src).count() == 0


def test_ambiguous_matches(spark, data_root):
    from brute import legacy_merge, or3, ne
    from feeds import as_of, snapshots
    from starload.plans import retail

    src = f"{data_root}/odd"
    spec = retail.DWH_AREA_LU
    snaps = snapshots(read(src, "v_area_tr"), spec.data_names)
    (d1, r1), (d2, r2) = snaps[0], snaps[1]
    t = legacy_merge([], r1, match="AREA_ID", tracked=spec.tracked, updated=spec.tracked,
                     keys=[("AREA_KEY", "AREA_ID", False)], as_of=as_of(d1))
    want = []
    for row in t:
        if isnull(row["AREA_ID"]):
            continue
        n = sum(1 for s in r2 if s["AREA_ID"] == row["AREA_ID"] and or3([ne(row[c], s[c]) for c in spec.tracked]) is True)
        if n >= 2:
            want.append((row["AREA_KEY"], row["LOC_ID"], row["AREA_ID"], n))
    got = [(r.AREA_KEY, r.LOC_ID, r.AREA_ID, r.N_CHANGED) for r in jobs.ambiguous_matches(spark, src).collect()]
    key = lambda x: tuple((v is None, v or 0) for v in x)
    assert sorted(got, key=key) == sorted(want, key=key)
