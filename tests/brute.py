"""Row-by-row models of the loads, used as independent checks.

These loop over plain Python rows exactly as the load rules are worded, with
no joins, ranks or aggregates shared with the Spark code.  They are only
meant for the small tables the tests build or read.
"""

from __future__ import annotations

import datetime as dt

OPEN_END = dt.datetime(2199, 12, 31, 23, 59, 59, 999999)


def isnull(v) -> bool:
    if v is None:
        return True
    try:
        return bool(v != v)
    except (TypeError, ValueError):
        return False


def norm(v):
    if isnull(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def ne(a, b):
    """SQL ``a <> b``: None when either side is NULL."""
    if isnull(a) or isnull(b):
        return None
    return a != b


def or3(vals):
    if any(v is True for v in vals):
        return True
    if any(v is None for v in vals):
        return None
    return False


def rank_of(values, v, dense=False):
    """1 + number of (distinct, if dense) non-NULL values below v; NULL last."""
    nn = [x for x in values if not isnull(x)]
    if dense:
        nn = set(nn)
    if isnull(v):
        return 1 + len(nn)
    return 1 + sum(1 for x in nn if x < v)


def key_base(values):
    nn = [x for x in values if not isnull(x) and x >= 0]
    return max(nn) if nn else 0


def legacy_merge(target, source, *, match, tracked, updated, keys, as_of, flag="boolean",
                 reopen_on_change=False, close=True, concat=None, derived=()):
    """One legacy load; ``target``/``source`` are lists of dicts.

    Returns the next table, or None when a target row has two or more
    changed matches (the load then changes nothing).
    """

    def mk(row):
        if concat:
            a, b = row[concat[0]], row[concat[1]]
            if isnull(a) or isnull(b):
                return None
            return f"{a}{b}"
        return None if isnull(row[match]) else row[match]

    closed_val, open_val = (True, False) if flag == "boolean" else ("Y", "N")
    out = []
    for t in target:
        k = mk(t)
        hits = [s for s in source if k is not None and mk(s) == k and or3([ne(t[c], s[c]) for c in tracked]) is True]
        if len(hits) >= 2:
            return None
        t = dict(t)
        if hits:
            s = hits[0]
            for c in updated:
                t[c] = s[c]
            if flag is not None:
                t["REC_START_TS"] = as_of
                t["REC_END_TS"] = OPEN_END
                if reopen_on_change:
                    t["REC_CLOSE_FLG"] = open_val
        out.append(t)
    tkeys = {mk(t) for t in target if mk(t) is not None}
    new = [dict(s) for s in source if mk(s) is None or mk(s) not in tkeys]
    for name, rank_on, dense in keys:
        base = key_base([s[rank_on] for s in source])
        vals = [n[rank_on] for n in new]
        for n in new:
            n[name] = base + rank_of(vals, n[rank_on], dense)
    for n in new:
        for name, src in derived:
            n[name] = None if n[src] is None else dt.datetime.combine(n[src].date(), dt.time())
        if flag is not None:
            n["REC_START_TS"] = as_of
            n["REC_END_TS"] = OPEN_END
            n["REC_CLOSE_FLG"] = open_val
    out.extend(new)
    if close and flag is not None:
        src_ids = [mk(s) for s in source]
        if not source:
            for t in out:
                t["REC_CLOSE_FLG"], t["REC_END_TS"] = closed_val, as_of
        elif any(i is None for i in src_ids):
            pass
        else:
            ids = set(src_ids)
            for t in out:
                if mk(t) is not None and mk(t) not in ids:
                    t["REC_CLOSE_FLG"], t["REC_END_TS"] = closed_val, as_of
    return out


def safe_merge(target, source, *, key, tracked, data, key_name, rank_cols, as_of):
    """One corrected load (null-safe, reopening, stable keys, quarantine)."""
    distinct = []
    for s in source:
        if s not in distinct:
            distinct.append(s)
    by_key = {}
    bad = set()
    for s in distinct:
        k = tuple(s[c] for c in key)
        if any(isnull(x) for x in k):
            continue
        if k in by_key:
            bad.add(k)
        by_key[k] = s
    accepted = {k: s for k, s in by_key.items() if k not in bad}
    top = max([t[key_name] for t in target], default=0)
    out = []
    for t in target:
        t = dict(t)
        k = tuple(t[c] for c in key)
        if k in accepted:
            s = accepted[k]
            chg = any(norm(t[c]) != norm(s[c]) for c in tracked)
            if chg:
                for c in tracked:
                    t[c] = s[c]
                t["REC_START_TS"] = as_of
            if t["REC_CLOSE_FLG"]:
                t["REC_CLOSE_FLG"], t["REC_END_TS"], t["REC_START_TS"] = False, OPEN_END, as_of
        elif k not in bad and not t["REC_CLOSE_FLG"]:
            t["REC_CLOSE_FLG"], t["REC_END_TS"] = True, as_of
        out.append(t)
    existing = {tuple(t[c] for c in key) for t in target}
    new = [s for k, s in accepted.items() if k not in existing]
    order = sorted({tuple(s[c] for c in rank_cols) for s in new})
    for s in new:
        n = {c: s[c] for c in data}
        n[key_name] = top + 1 + order.index(tuple(s[c] for c in rank_cols))
        n["REC_START_TS"], n["REC_END_TS"], n["REC_CLOSE_FLG"] = as_of, OPEN_END, False
        out.append(n)
    return out


def as_rows(pdf):
    return [{k: norm(v) for k, v in r.items()} for r in pdf.to_dict("records")]


def canon(rows, cols):
    def key(v):
        return (v is None, str(type(v)), v if v is not None else 0)

    return sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=lambda t: [key(v) for v in t])
