"""Splitting a snapshot into accepted and quarantined rows."""

import json
from collections import Counter, defaultdict

from starload.operators.merge import accept_snapshot
from starload.plans import retail
from starload.plans.quarantine import quarantine_report
from starload.plans.jobs import location_quarantine
from starload.plans.replay import feed_snapshot, load_source, snapshot_dates
from starload.sources.tables import read_table


def split_by_hand(rows, key):
    """Plain-Python split: distinct rows, then a key is bad when NULL or
    carried by two or more distinct rows."""
    distinct = set(rows)
    per_key = Counter(r[key] for r in distinct if r[key] is not None)
    bad = {r for r in distinct if r[key] is None or per_key[r[key]] > 1}
    return distinct - bad, bad


def test_accept_snapshot_odd_rows(spark):
    rows = [
        (1, "a"),
        (1, "a"),  # exact repeat: counted once, accepted
        (2, "b"),
        (2, "c"),  # id 2 on two differing rows: both quarantined
        (None, "d"),  # NULL id
        (None, "d"),
        (3, None),  # NULL attribute alone is fine
    ]
    df = spark.createDataFrame(rows, "ID long, DESC string")
    accepted, quarantined = accept_snapshot(df, ["ID"])
    got_a = {tuple(r) for r in accepted.collect()}
    got_q = sorted((tuple(r) for r in quarantined.collect()), key=repr)
    assert got_a == {(1, "a"), (3, None)}
    assert got_q == sorted([(2, "b"), (2, "c"), (None, "d")], key=repr)


def test_location_quarantine_matches_plain_split(spark, data_root):
    source_dir = f"{data_root}/odd"
    feed, spec = retail.LOADS["location"]
    feed_df = read_table(spark, source_dir, feed.name)
    cols = list(spec.data_names)
    want = set()
    for d in snapshot_dates(feed_df):
        conformed = load_source(feed_snapshot(feed_df, d), feed, spec).select(*cols)
        rows = [tuple(r) for r in conformed.collect()]
        if any(isinstance(v, str) and len(v) > 40 for r in rows for v in r):
            continue  # rejected whole
        _, bad = split_by_hand(rows, cols.index("LOC_ID"))
        for r in bad:
            reason = "NULL id" if r[cols.index("LOC_ID")] is None else "conflicting rows"
            want.add((d, *r, reason))
    got = location_quarantine(spark, source_dir).select("SNAP_DT", *cols, "REASON").collect()
    got_rows = [tuple(r) for r in got]
    assert len(got_rows) == len(set(got_rows))
    assert set(got_rows) == want


def test_quarantine_report_matches_plain_split(spark, data_root, tmp_path):
    source_dir = f"{data_root}/odd"
    report = quarantine_report(spark, source_dir, str(tmp_path / "kept")).collect()
    # the bridge keyed on two ids, and a dimension with one rejected snapshot
    for name, keys in {"v_area_tr": ["LOC_ID", "AREA_ID"], "v_location_tr": ["LOC_ID"]}.items():
        rows = [r.asDict() for r in read_table(spark, source_dir, name).collect()]
        days = defaultdict(list)
        for r in rows:
            days[r.pop("SNAP_DT")].append(r)
        want = Counter()
        for day, sent in days.items():
            long = [r for r in sent if any(isinstance(v, str) and len(v) > 40 for v in r.values())]
            versions = defaultdict(set)
            for r in sent:
                versions[tuple(r[k] for k in keys)].add(tuple(r.values()))
            for r in long or sent:
                key = tuple(r[k] for k in keys)
                reason = "TEXT_TOO_LONG" if long else "NULL_KEY" if None in key else "CONFLICT" if len(versions[key]) > 1 else None
                if reason:
                    want[day, reason, *(r[k] for k in keys)] += 1
        got = Counter((r.SNAP_DT, r.REASON, *(json.loads(r.ROW_JSON)[k] for k in keys)) for r in report if r.FEED == name)
        assert got == want and want
