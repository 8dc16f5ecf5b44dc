"""Type-1 merges, soft-closing and the fact upsert.

Parquet has no row-level MERGE or UPDATE, so every load is a function from
(current table, snapshot) to the next table, written as a new directory by
the caller.

Legacy semantics (``Policy.legacy()``)
-----------------------------------------
A target row and a snapshot row *match* on an equal non-NULL natural id; the
match is *changed* when a tracked column differs with both sides non-NULL.
A target row with two or more changed matches makes the whole merge fail.
One changed match overwrites the updated columns and restamps the row.
Unmatched snapshot rows (NULL ids too) are inserted with ``base + rank``
keys; then rows whose id left the snapshot are closed with ``NOT IN``
semantics.

The natural id need not be unique on either side (bridges match on a group
id shared by many locations), so pairing rows on the id could emit
``|group|^2`` pairs for a hot group.  Instead the number of changed matches
of a target value vector ``u`` is computed as ``n(id) - compatible(u)``,
where a snapshot row is compatible when it agrees with ``u`` on every
tracked column non-NULL on both sides.  ``compatible(u)`` is a sum over
snapshot NULL patterns of pre-aggregated counts, found by one many-to-one
equi-join after a fan-out bounded by the number of NULL patterns present.
When exactly one match changed, that snapshot row is recovered from
per-group min/max values of a column where it must differ, again with
many-to-one joins only.  No step pairs rows within a group.

Most ids have a single snapshot row.  Their target rows meet it in one plain
join and are compared directly; only the other ids are counted as above.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.columns import (
    as_of_literal,
    concat_key,
    day_key,
    flag_value,
    open_end,
)
from starload.operators.keys import assign_keys, global_rank, key_base
from starload.session import are_few, broadcast_if_few, empty_frame, materialize, new_run_dir
from starload.sources.versions import CHANGE
from starload.spec import Policy, TableSpec

MK = "_mk"


class MergeAborted(RuntimeError):
    """Raised when a target row has two or more changed matches."""


class EmptySnapshot(RuntimeError):
    """Raised when a corrected load receives an empty snapshot."""


def match_key(df: DataFrame | None, spec: TableSpec) -> Column:
    if spec.concat_match:
        a, b = spec.match_on
        return concat_key(F.col(a), F.col(b))
    return F.col(spec.match_on[0])


def empty_table(spark, spec: TableSpec) -> DataFrame:
    """A first load starts from an empty table of the target's schema."""
    return empty_frame(spark, spec.schema_ddl())


def _pattern(cols: list[str]) -> Column:
    parts = [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)]
    return reduce(lambda a, b: a + b, parts) if parts else F.lit(0)


def _masked(cols: list[str], p: Column, t: Column) -> list[Column]:
    w = p.bitwiseOR(t)
    return [
        F.when(w.bitwiseAND(F.lit(1 << i)) != 0, F.lit(None).cast(dict_type))
        .otherwise(F.col(c))
        .alias(f"_m{i}")
        for i, (c, dict_type) in enumerate(cols)
    ]


@dataclass
class SnapshotStats:
    too_long: int
    rows: int
    has_null_id: bool
    bases: dict[str, int]
    patterns: list[int]


def snapshot_stats(source: DataFrame, spec: TableSpec, too_long: Column | None = None) -> SnapshotStats:
    """One aggregate over the snapshot: size, NULL ids, key bases, NULL
    patterns and (given a predicate) the rows whose text breaks a limit."""
    src = source.withColumn(MK, match_key(source, spec))
    aggs = [
        F.sum((too_long if too_long is not None else F.lit(False)).cast("int")).alias("too_long"),
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col(MK).isNull().cast("int")).alias("null_id"),
        F.collect_set(F.when(F.col(MK).isNotNull(), _pattern(list(spec.tracked)))).alias("patterns"),
    ]
    aggs += [key_base(F.col(k.base_column)).alias(f"base_{k.name}") for k in spec.keys]
    r = src.agg(*aggs).collect()[0]
    return SnapshotStats(
        too_long=int(r["too_long"] or 0),
        rows=int(r["rows"]),
        has_null_id=bool(r["null_id"] or 0),
        bases={k.name: int(r[f"base_{k.name}"]) for k in spec.keys},
        patterns=sorted(int(p) for p in r["patterns"]),
    )


def changed_match_counts(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    stats: SnapshotStats,
    target_patterns: list[int] | None = None,
) -> DataFrame:
    """Per distinct target vector (id + tracked values): how many snapshot rows
    are changed matches, plus the values of that row when there is one.

    Columns: ``_mk``, tracked..., ``_ng`` (snapshot rows with that id, NULL
    when the id is absent), ``_n_changed`` and ``_new_<col>`` for each
    updated column.
    """
    tracked = list(spec.tracked)
    carry = list(dict.fromkeys(tracked + list(spec.update_columns)))
    types = dict(source.dtypes)
    typed = [(c, types[c]) for c in tracked]

    tm = target.withColumn(MK, match_key(target, spec)).where(F.col(MK).isNotNull())
    sm = source.withColumn(MK, match_key(source, spec)).where(F.col(MK).isNotNull())

    tv = tm.select(MK, *tracked).distinct()
    sv = sm.groupBy(MK, *carry).agg(F.count(F.lit(1)).alias("_sm"))
    svt = sv.groupBy(MK, *tracked).agg(F.sum("_sm").alias("_sm")) if carry != tracked else sv
    ng = svt.groupBy(MK).agg(
        F.sum("_sm").alias("_ng"),
        *[F.min(c).alias(f"_mn{i}") for i, c in enumerate(tracked)],
        *[F.max(c).alias(f"_mx{i}") for i, c in enumerate(tracked)],
    )

    if target_patterns is None:
        target_patterns = sorted(int(r[0]) for r in tv.select(_pattern(tracked).alias("p")).distinct().collect())
    src_patterns = stats.patterns or [0]
    tgt_patterns = target_patterns or [0]

    # Snapshot side: one row per (vector, target NULL pattern), aggregated.
    s_fan = (
        svt.withColumn("_p", _pattern(tracked))
        .withColumn("_t", F.explode(F.array(*[F.lit(t) for t in tgt_patterns])))
        .select("_p", "_t", MK, *_masked(typed, F.col("_p"), F.col("_t")), "_sm")
        .groupBy("_p", "_t", MK, *[f"_m{i}" for i in range(len(tracked))])
        .agg(F.sum("_sm").alias("_cnt"))
    )
    # Target side: one row per (vector, snapshot NULL pattern).
    t_fan = (
        tv.withColumn("_t", _pattern(tracked))
        .withColumn("_p", F.explode(F.array(*[F.lit(p) for p in src_patterns])))
        .select("_p", "_t", MK, *tracked, *_masked(typed, F.col("_p"), F.col("_t")))
    )
    keys = ["_p", "_t", MK] + [f"_m{i}" for i in range(len(tracked))]
    s_fan_r = s_fan.select(*[F.col(k).alias(f"_s{k}") for k in keys], "_cnt")
    cond = [t_fan[k].eqNullSafe(s_fan_r[f"_s{k}"]) for k in keys]
    compat = (
        t_fan.join(s_fan_r, cond, "left")
        .groupBy(MK, *tracked)
        .agg(F.sum(F.coalesce(F.col("_cnt"), F.lit(0))).alias("_compat"))
    )

    counted = compat.join(ng, MK, "left").withColumn(
        "_n_changed", F.when(F.col("_ng").isNull(), F.lit(0)).otherwise(F.col("_ng") - F.col("_compat"))
    )

    # Recover the single changed snapshot row: on a column where it differs,
    # every other snapshot row of the id equals u, so min or max gives it.
    cands = []
    for i, c in enumerate(tracked):
        u, mn, mx = F.col(c), F.col(f"_mn{i}"), F.col(f"_mx{i}")
        val = F.when(u.isNotNull() & mn.isNotNull() & (mn != u), mn).when(
            u.isNotNull() & mx.isNotNull() & (mx != u), mx
        )
        cands.append(F.when(val.isNotNull(), F.struct(F.lit(i).alias("i"), val.cast("string").alias("v"))))
    pick = F.coalesce(*cands) if cands else F.lit(None)
    counted = counted.withColumn("_pick", F.when(F.col("_n_changed") == 1, pick))
    counted = counted.withColumn("_pi", F.col("_pick.i")).withColumn("_pv", F.col("_pick.v")).drop("_pick")
    exploded = sv.select(
        MK,
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("v")) for i, c in enumerate(tracked)])
        ).alias("_cv"),
        *[F.col(c).alias(f"_new_{c}") for c in carry],
    ).where(F.col("_cv.v").isNotNull())
    exploded = exploded.select(
        F.col(MK).alias("_xmk"), F.col("_cv.i").alias("_xi"), F.col("_cv.v").alias("_xv"), *[f"_new_{c}" for c in carry]
    )
    picked = counted.join(
        exploded,
        (counted[MK] == exploded["_xmk"])
        & (counted["_pi"] == exploded["_xi"])
        & (counted["_pv"] == exploded["_xv"]),
        "left",
    )
    return picked.select(MK, *tracked, "_ng", "_n_changed", *[f"_new_{c}" for c in carry])


def _annotate(target: DataFrame, counts: DataFrame, spec: TableSpec) -> DataFrame:
    tracked = list(spec.tracked)
    tm = target.withColumn(MK, match_key(target, spec))
    r = counts.select(*[F.col(c).alias(f"_r_{c}") for c in [MK] + tracked], "_ng", "_n_changed",
                      *[c for c in counts.columns if c.startswith("_new_")])
    cond = [tm[MK] == r[f"_r_{MK}"]] + [tm[c].eqNullSafe(r[f"_r_{c}"]) for c in tracked]
    return tm.join(r, cond, "left").drop(*[f"_r_{c}" for c in [MK] + tracked])


@dataclass
class MergeResult:
    """``changes`` holds the table's rows with ``CHANGE_TYPE``: I for inserted,
    U for updated, C for closed, and NULL for rows left as they were."""

    changes: DataFrame
    aborted: bool
    n_ambiguous: int
    cached: list

    @property
    def table(self) -> DataFrame:
        return self.changes.drop(CHANGE)


def ambiguous_rows(target: DataFrame, counts: DataFrame, spec: TableSpec) -> DataFrame:
    """Target rows that two or more changed snapshot rows would update."""
    ann = _annotate(target, counts, spec)
    return ann.where(F.col("_n_changed") >= 2)


def merge_snapshot(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    as_of,
    close: bool = True,
    stats: SnapshotStats | None = None,
    buckets: int | None = None,
    target_patterns: list[int] | None = None,
) -> MergeResult:
    """Legacy type-1 merge of one snapshot, optionally followed by closing.

    Returns the next table (lazy) or ``aborted=True`` when a target row has
    two or more changed matches; in that case ``table`` is the unchanged
    target, so merge and close succeed or fail together.
    """
    stats = stats or snapshot_stats(source, spec)
    res = _merge_matches(target, source, spec, as_of, close, stats, target_patterns)
    if res.aborted:
        return res
    inserted = _inserted(new_rows(target, source, spec), spec, as_of, stats, buckets)
    return MergeResult(res.changes.unionByName(inserted), False, 0, res.cached)


def _merge_matches(target, source, spec: TableSpec, as_of, close: bool, stats: SnapshotStats, target_patterns: list[int] | None) -> MergeResult:
    """The target's rows after the merge, without the snapshot's new rows."""
    carry = list(dict.fromkeys([*spec.tracked, *spec.update_columns]))
    keyed = source.withColumn(MK, match_key(source, spec)).where(F.col(MK).isNotNull())
    ids = keyed.groupBy(MK).agg(F.count(F.lit(1)).alias("_ng"), F.min(F.struct(*carry)).alias("_one"))
    ids = ids.persist(StorageLevel.MEMORY_AND_DISK)
    cached = [ids]
    several = ids.where("_ng > 1").select(MK)
    tm = target.withColumn(MK, match_key(target, spec))
    ann = tm.join(ids, MK, "left")
    single = F.col("_ng") == 1
    upd = single & changed({c: F.col(c) for c in spec.tracked}, {c: F.col("_one")[c] for c in spec.tracked}, null_safe=False)
    new = {c: F.col("_one")[c] for c in spec.update_columns}
    if several.limit(1).count():
        counts = changed_match_counts(
            tm.join(several, MK, "left_semi").drop(MK), keyed.join(several, MK, "left_semi").drop(MK), spec, stats, target_patterns
        ).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(counts)
        n_amb = counts.where(F.col("_n_changed") >= 2).count()
        if n_amb:
            for c in cached:
                c.unpersist()
            return MergeResult(target.withColumn(CHANGE, F.lit(None).cast("string")), True, n_amb, [])
        hits = counts.where("_n_changed = 1").select(*[F.col(c).alias(f"_r_{c}") for c in [MK, *spec.tracked]], F.struct(*[F.col(f"_new_{c}").alias(c) for c in carry]).alias("_of_several"))
        ann = ann.join(hits, [ann[MK] == hits[f"_r_{MK}"]] + [ann[c].eqNullSafe(hits[f"_r_{c}"]) for c in spec.tracked], "left")
        upd = F.coalesce(upd, F.lit(False)) | F.col("_of_several").isNotNull()
        new = {c: F.when(single, v).otherwise(F.col("_of_several")[c]) for c, v in new.items()}
    ann = ann.withColumn("_upd", F.coalesce(upd, F.lit(False)))

    ts = as_of_literal(as_of)
    upd, closing = F.col("_upd"), F.lit(False)
    cols = {c: F.col(c) for c in target.columns}
    for c in spec.update_columns:
        cols[c] = F.when(upd, new[c]).otherwise(F.col(c))
    if spec.audit:
        cols["REC_START_TS"] = F.when(upd, ts).otherwise(F.col("REC_START_TS"))
        cols["REC_END_TS"] = F.when(upd, open_end()).otherwise(F.col("REC_END_TS"))
        if spec.reopen_on_change:
            cols["REC_CLOSE_FLG"] = F.when(upd, flag_value(spec.flag, False)).otherwise(F.col("REC_CLOSE_FLG"))
        if close and spec.close_missing:
            closing = _not_in(F.col(MK), F.col("_ng").isNotNull(), stats)
            cols["REC_CLOSE_FLG"] = F.when(closing, flag_value(spec.flag, True)).otherwise(cols["REC_CLOSE_FLG"])
            cols["REC_END_TS"] = F.when(closing, ts).otherwise(cols["REC_END_TS"])
    mark = F.when(closing, "C").when(upd, "U")
    return MergeResult(ann.select(*[cols[c].alias(c) for c in spec.layout], mark.alias(CHANGE)), False, 0, cached)


def _inserted(new: DataFrame, spec: TableSpec, as_of, stats: SnapshotStats, buckets: int | None = None) -> DataFrame:
    """New snapshot rows as the table holds them, with their keys."""
    new = assign_keys(new, spec.keys, stats.bases, buckets=buckets)
    return _stamp_new(new, spec, as_of_literal(as_of)).select(*spec.layout, F.lit("I").alias(CHANGE))


def merge_touched(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    as_of,
    stats: SnapshotStats | None = None,
    target_patterns: list[int] | None = None,
) -> MergeResult:
    """The same merge for a table that never closes rows, giving only the rows
    that a load has to write: new ones, and all rows of ids with a change.

    The ids that table and snapshot share are found first, by themselves.  They
    are few where most snapshot rows are new, and are broadcast then: only
    rows that meet are moved to be compared, and new rows only to be ranked.
    Where they are many, the snapshot meets them once and is stored in that form,
    since its rows are read several times from here.
    """
    stats = stats or snapshot_stats(source, spec)
    spark = target.sparkSession
    keyed, old = source.withColumn(MK, match_key(source, spec)), target.withColumn(MK, match_key(target, spec))
    known = old.select(MK).join(keyed.select(MK), MK, "left_semi").distinct()
    known = materialize(known, new_run_dir(spark, "known-ids"))
    if are_few(known):
        known = F.broadcast(known)
        again, fresh = keyed.join(known, MK, "left_semi"), keyed.join(known, MK, "left_anti")
    else:
        met = keyed.join(known.withColumn("_known", F.lit(True)), MK, "left")
        met = materialize(met, new_run_dir(spark, "met-rows"))
        again, fresh = met.where("_known").drop("_known"), met.where("_known IS NULL").drop("_known")
    touched = old.join(known, MK, "left_semi").drop(MK).persist(StorageLevel.MEMORY_AND_DISK)
    res = _merge_matches(touched, again.drop(MK), spec, as_of, False, stats, target_patterns)
    if res.aborted:
        touched.unpersist()
        return res
    rows = res.changes
    moved = F.max(F.when(F.col(CHANGE) == "U", F.lit(True))).over(Window.partitionBy(match_key(rows, spec)))
    changed_ids = rows.withColumn("_moved", moved).where("_moved").drop("_moved").withColumn(CHANGE, F.lit("U"))
    new = _inserted(fresh.drop(MK), spec, as_of, stats)
    return MergeResult(changed_ids.unionByName(new), False, 0, [*res.cached, touched])


def put_over(target: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """The table after a load that gave ``changes``, as ``merge_touched`` does:
    changed ids replace all their older rows."""
    moved = broadcast_if_few(changes.where(f"{CHANGE} = 'U'").select(match_key(changes, spec).alias(MK)).distinct())
    rest = target.withColumn(MK, match_key(target, spec)).join(moved, MK, "left_anti").drop(MK)
    return rest.unionByName(changes.drop(CHANGE))


def _not_in(id_col: Column, present: Column, stats: SnapshotStats) -> Column:
    """``id NOT IN (snapshot ids)`` under SQL's three-valued logic."""
    if stats.rows == 0:
        return F.lit(True)
    if stats.has_null_id:
        return F.lit(False)
    return id_col.isNotNull() & ~present


def new_rows(target: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """Snapshot rows with no target row of the same non-NULL id (NULL ids always)."""
    ids = target.select(match_key(target, spec).alias(MK)).where(F.col(MK).isNotNull()).distinct()
    src = source.withColumn(MK, match_key(source, spec))
    return src.join(ids, MK, "left_anti").drop(MK)


def _stamp_new(df: DataFrame, spec: TableSpec, ts: Column) -> DataFrame:
    for name, expr in spec.derived:
        df = df.withColumn(name, day_key(F.col(expr)))
    if spec.audit:
        df = audit_stamp(df, ts, spec.flag)
    return df


def audit_stamp(df: DataFrame, as_of, flag: str = "boolean") -> DataFrame:
    """Stamp rows entering a dimension: start as_of, open end, not closed."""
    ts = as_of if isinstance(as_of, Column) else as_of_literal(as_of)
    return df.withColumns(
        {"REC_START_TS": ts, "REC_END_TS": open_end(), "REC_CLOSE_FLG": flag_value(flag, False)}
    )


def soft_close(target: DataFrame, source: DataFrame, spec: TableSpec, as_of, policy: Policy = Policy.legacy()) -> DataFrame:
    """Close rows whose id has left the snapshot; never delete.

    Legacy: ``NOT IN`` semantics (an empty snapshot closes everything, one
    NULL id closes nothing) and already closed rows are stamped again.
    Corrected: closes open rows only and keeps their first end time.
    """
    stats = snapshot_stats(source, spec)
    ids = source.select(match_key(source, spec).alias("_sid")).where(F.col("_sid").isNotNull()).distinct()
    tm = target.withColumn(MK, match_key(target, spec))
    j = tm.join(ids, tm[MK] == ids["_sid"], "left")
    closing = _not_in(F.col(MK), F.col("_sid").isNotNull(), stats)
    if policy.close_open_only:
        closing = closing & (F.col("REC_CLOSE_FLG") == flag_value(spec.flag, False))
    ts = as_of_literal(as_of)
    return j.select(
        *[
            F.when(closing, flag_value(spec.flag, True)).otherwise(F.col(c)).alias(c)
            if c == "REC_CLOSE_FLG"
            else F.when(closing, ts).otherwise(F.col(c)).alias(c)
            if c == "REC_END_TS"
            else F.col(c)
            for c in target.columns
        ]
    )


# ---------------------------------------------------------------------------
# Corrected policy
# ---------------------------------------------------------------------------


def accept_snapshot(source: DataFrame, key_cols: list[str], path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a snapshot into accepted rows (one per key) and quarantined rows.

    Exact repeats count once.  Rows with a NULL key part, and every row of a
    key carried by two or more distinct rows, are quarantined.  A large snapshot
    is brought together by key once if ``path`` names a folder for the result.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
    row = F.struct(*source.columns)
    per_key = source.where(~null_key).groupBy(*key_cols).agg(F.min(row).alias("_low"), F.max(row).alias("_high"))
    per_key = per_key.select("_low.*", (F.col("_low") == F.col("_high")).alias("_clear"))
    if path is not None:
        per_key = materialize(per_key, path)
    accepted = per_key.where("_clear").drop("_clear")
    conflicts = per_key.where("NOT _clear").select(*key_cols)
    if path is not None:
        conflicts = broadcast_if_few(conflicts)
    quarantined = source.where(null_key).unionByName(source.join(conflicts, key_cols, "left_semi")).distinct()
    return accepted, quarantined


def sync_changes(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    as_of,
    key_cols: list[str],
    rank_cols: list[str],
    policy: Policy = Policy.safe(),
    buckets: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Corrected dimension or bridge load of one snapshot.

    Matches on ``key_cols`` (unique on both sides after quarantine), detects
    changes null-safely, reopens matched closed rows, keys new rows from the
    target's largest key plus a dense rank over ``rank_cols``, and closes
    only open rows whose key left the snapshot.  Quarantined keys change
    nothing.  Returns (table rows with ``CHANGE_TYPE``, quarantined rows);
    the type is NULL for rows that the load leaves as they were.
    """
    n_src = source.count()
    if n_src == 0 and not policy.allow_empty:
        raise EmptySnapshot(f"{spec.name}: empty snapshot refused")
    accepted, quarantined = accept_snapshot(source, key_cols)
    key_name = spec.keys[0].name
    top = target.agg(F.coalesce(F.max(key_name), F.lit(0)).alias("m")).collect()[0]["m"]
    ts = as_of_literal(as_of)
    tracked = list(spec.tracked)
    data = spec.data_names

    src = accepted.select(*[F.col(c).alias(f"_s_{c}") for c in data]).withColumn("_in_src", F.lit(True))
    qkeys = quarantined.select(*[F.col(c).alias(f"_q_{c}") for c in key_cols]).where(
        reduce(lambda a, b: a & b, [F.col(f"_q_{c}").isNotNull() for c in key_cols])
    ).distinct().withColumn("_in_q", F.lit(True))
    j = target.join(src, [target[c] == src[f"_s_{c}"] for c in key_cols], "left")
    j = j.join(qkeys, [j[c] == qkeys[f"_q_{c}"] for c in key_cols], "left")
    matched = F.col("_in_src").isNotNull()
    is_closed = F.col("REC_CLOSE_FLG") == flag_value(spec.flag, True)
    chg = matched & changed(
        {c: F.col(c) for c in tracked}, {c: F.col(f"_s_{c}") for c in tracked}, null_safe=policy.null_safe
    )
    reopen = matched & is_closed if policy.reopen else F.lit(False)
    restamp = chg | reopen
    if n_src == 0:
        closing = ~is_closed
    else:
        closing = ~matched & F.col("_in_q").isNull() & ~is_closed
    cols = {c: F.col(c) for c in target.columns}
    for c in spec.update_columns:
        cols[c] = F.when(chg, F.col(f"_s_{c}")).otherwise(F.col(c))
    cols["REC_START_TS"] = F.when(restamp, ts).otherwise(F.col("REC_START_TS"))
    cols["REC_END_TS"] = F.when(reopen, open_end()).when(closing, ts).otherwise(F.col("REC_END_TS"))
    cols["REC_CLOSE_FLG"] = (
        F.when(reopen, flag_value(spec.flag, False)).when(closing, flag_value(spec.flag, True)).otherwise(F.col("REC_CLOSE_FLG"))
    )
    mark = F.when(restamp, "U").when(closing, "C")
    kept = j.select(*[cols[c].alias(c) for c in spec.layout], mark.alias(CHANGE))

    new = accepted.join(target.select(*key_cols), key_cols, "left_anti")
    new = global_rank(new, rank_cols, out="_dr", dense=True, buckets=buckets)
    new = new.withColumn(key_name, (F.lit(int(top)) + F.col("_dr")).cast("bigint")).drop("_dr")
    new = audit_stamp(new, ts, spec.flag).select(*spec.layout, F.lit("I").alias(CHANGE))
    return kept.unionByName(new), quarantined


def sync_safe(target: DataFrame, source: DataFrame, spec: TableSpec, as_of, key_cols, rank_cols, policy: Policy = Policy.safe()):
    """(next table, quarantined rows) of the corrected load."""
    rows, quarantined = sync_changes(target, source, spec, as_of, key_cols, rank_cols, policy)
    return rows.drop(CHANGE), quarantined


def changed(old, new, null_safe):
    from starload.functions.columns import changed as _changed

    return F.coalesce(_changed(old, new, null_safe), F.lit(False))
