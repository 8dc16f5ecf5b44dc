"""Folding daily full snapshots into a table, one snapshot at a time.

Each snapshot's changes are written under the run folder and the table is read
back before the next one is applied, so every step starts from a short plan and
a lost executor never recomputes earlier days.  A per-table progress marker
records the last completed snapshot; a restarted run skips everything up to
it, so rerunning or resuming ends in the same table as a full replay.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.conform import conform, sales_work_casts, staging, too_long_any
from starload.functions.columns import row_json
from starload.operators.merge import match_key, merge_snapshot, merge_touched, snapshot_stats, sync_changes
from starload.session import STORED_AS
from starload.sources.tables import is_missing
from starload.sources.versions import CHANGE, current_rows, write_changes
from starload.spec import FeedSpec, Policy, TableSpec

log = logging.getLogger("starload")

SNAP = "SNAP_DT"


def snapshot_dates(feed: DataFrame) -> list[_dt.date]:
    """The snapshot dates of a feed table, in order (one row per day)."""
    return [r[0] for r in feed.select(SNAP).distinct().orderBy(SNAP).collect()]


def feed_snapshot(feed: DataFrame, d: _dt.date) -> DataFrame:
    """One snapshot with ``SNAP_DT`` dropped (the filter reaches the scan)."""
    return feed.where(F.col(SNAP) == F.lit(d)).drop(SNAP)


def rejected(snapshot: DataFrame, feed: FeedSpec) -> int:
    """Rows of a typed snapshot whose text breaks its limit (0 = accepted)."""
    if not feed.text_limits:
        return 0
    return snapshot.where(too_long_any(feed)).count()


def load_source(snapshot: DataFrame, feed: FeedSpec, spec: TableSpec) -> DataFrame:
    """Staging rows as the load's work table sees them (by position)."""
    src = conform(snapshot, spec.data_names) if feed is None else conform(staging(snapshot, feed), spec.data_names)
    if spec.name == "DWH_SALES_TXN_MASTER":
        src = sales_work_casts(src)
    return src


def closes_rows(spec: TableSpec) -> bool:
    """Whether a load of the table may close or restamp rows that its
    snapshot does not hold."""
    return spec.audit and spec.close_missing


def table_state(spark: SparkSession, state: str, spec: TableSpec, policy: Policy) -> DataFrame:
    """The stored table, empty if ``state`` is.  Corrected loads replace rows by
    their surrogate key, which is unique; legacy ones by the match key."""
    return current_rows(spark, state, spec.schema_ddl(), _replaced_by(spark, spec, policy))


def _replaced_by(spark: SparkSession, spec: TableSpec, policy: Policy):
    if policy.reject_bad_keys:
        return F.col("TXN_LINE_ITEM_KEY" if not spec.audit else spec.keys[0].name)
    return match_key(None, spec)


def store_load(spark: SparkSession, changes: DataFrame, state: str, path: str, spec: TableSpec, policy: Policy) -> str:
    """Write one load's result (rows with ``CHANGE_TYPE``) at ``path``; returns
    the table's new state.

    Only inserted and changed rows are written, except for legacy loads that
    close rows: they restamp all closed rows each day and give keys that may
    collide, so they write the table whole.
    """
    if not policy.reject_bad_keys and closes_rows(spec):
        changes.drop(CHANGE).write.mode("overwrite").parquet(path, compression=STORED_AS)
        return path
    return write_changes(spark, changes.where(F.col(CHANGE).isNotNull()), state, path, spec.schema_ddl(), _replaced_by(spark, spec, policy))


def keep_refused(refused: DataFrame, keys: list[str], path: str) -> None:
    """Write the rows that a corrected load refused, with the reason."""
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    reason = F.when(no_key, "NULL_KEY").otherwise("CONFLICT")
    refused.select(reason.alias("REASON"), row_json(refused).alias("ROW_JSON")).write.mode("overwrite").parquet(path)


class Progress:
    """The snapshots a table has finished, kept beside its states.

    Marks are only ever added, each after the state it names is complete, so
    a stop at any moment leaves all earlier ones in place.
    """

    def __init__(self, spark: SparkSession, run_dir: str, table: str):
        self.spark = spark
        self.path = f"{run_dir}/{table}/_progress"

    def states(self) -> dict[_dt.date, str]:
        """Finished snapshot dates, and the folders that hold the table after
        each (none if it has no rows yet)."""
        try:
            rows = self.spark.read.schema("SNAP_DT date, STATE string").parquet(self.path).collect()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return {}
        return {r["SNAP_DT"]: r["STATE"] for r in rows}

    def read(self) -> tuple[_dt.date, str] | None:
        """The last finished snapshot."""
        return max(self.states().items(), default=None)

    def write(self, d: _dt.date, state_path: str) -> None:
        df = self.spark.range(1).select(F.lit(d).alias("SNAP_DT"), F.lit(state_path).alias("STATE"))
        df.coalesce(1).write.mode("append").parquet(self.path)


def replay(
    spark: SparkSession,
    feed_table: DataFrame,
    feed: FeedSpec | None,
    spec: TableSpec,
    run_dir: str,
    policy: Policy = Policy.legacy(),
    on_state: Callable[[_dt.date, DataFrame], None] | None = None,
    stop_after: int | None = None,
    key_cols: list[str] | None = None,
    rank_cols: list[str] | None = None,
    check_limits: bool = True,
    track_progress: bool = False,
    dates: list[_dt.date] | None = None,
) -> DataFrame:
    """Apply every snapshot of ``feed_table`` in date order, from empty.

    A snapshot whose text breaks a limit is rejected and changes nothing; a
    legacy merge that would update a row from two changed matches changes
    nothing either.  ``stop_after`` stops after that many snapshots (a
    planned stop); calling again with the same ``run_dir`` resumes when
    ``track_progress`` is on.  ``dates`` may pass the snapshot dates when the
    caller already knows them.
    """
    prog = Progress(spark, run_dir, spec.name) if track_progress else None
    done = prog.read() if prog else None
    state_path = done[1] if done is not None else ""
    state = table_state(spark, state_path, spec, policy)
    applied = 0
    # NULL patterns the table may hold; None means unknown (ask the table)
    patterns = [] if done is None else None
    for d in dates if dates is not None else snapshot_dates(feed_table):
        if done is not None and d <= done[0]:
            continue
        if stop_after is not None and applied >= stop_after:
            break
        snap = feed_snapshot(feed_table, d)
        src = load_source(snap, feed, spec)
        limit_check = too_long_any(feed) if (feed is not None and check_limits) else None
        if limit_check is not None:
            # the limits name staging columns; the work table binds them by position
            limit_check = too_long_any(_renamed_limits(feed, spec))
        if policy.reject_bad_keys:
            bad = src.where(limit_check).count() if limit_check is not None else 0
        else:
            stats = snapshot_stats(src, spec, limit_check)
            bad = stats.too_long
        if bad:
            log.warning("%s %s: snapshot rejected, %d rows over their text limit", spec.name, d, bad)
            _mark(prog, d, state_path)
            if on_state is not None:
                on_state(d, state)
            applied += 1
            continue
        path = f"{run_dir}/{spec.name}/snap={d.isoformat()}"
        if policy.reject_bad_keys:
            keys = key_cols or list(spec.match_on)
            changes, refused = sync_changes(state, src, spec, d, keys, rank_cols or list(spec.match_on), policy)
            keep_refused(refused, keys, f"{run_dir}/quarantine/{spec.name}/snap={d.isoformat()}")
            cached = []
        else:
            merge = merge_snapshot if closes_rows(spec) else merge_touched
            res = merge(state, src, spec, d, stats=stats, target_patterns=patterns)
            if res.aborted:
                log.warning("%s %s: merge aborted, %d rows with several changed matches", spec.name, d, res.n_ambiguous)
                _mark(prog, d, state_path)
                if on_state is not None:
                    on_state(d, state)
                applied += 1
                continue
            changes, cached = res.changes, res.cached
            # a row's tracked values come from the old table or the snapshot
            patterns = sorted(set(patterns or []) | set(stats.patterns)) if patterns is not None else None
        state_path = store_load(spark, changes, state_path, path, spec, policy)
        state = table_state(spark, state_path, spec, policy)
        for c in cached:
            c.unpersist()
        _mark(prog, d, state_path)
        if on_state is not None:
            on_state(d, state)
        applied += 1
    return state


def _mark(prog: Progress | None, d: _dt.date, path: str) -> None:
    if prog is not None:
        prog.write(d, path)


def _renamed_limits(feed: FeedSpec, spec: TableSpec) -> FeedSpec:
    pos = {c: i for i, c in enumerate(feed.names)}
    limits = tuple((spec.data_names[pos[c]], n) for c, n in feed.text_limits)
    return FeedSpec(feed.name, feed.header, feed.columns, limits, feed.rounded)


def replay_fact_safe(
    spark: SparkSession,
    sales_table: DataFrame,
    location_states: dict,
    run_dir: str,
    on_state: Callable[[_dt.date, DataFrame], None] | None = None,
) -> DataFrame:
    """The sales fact after every snapshot, under the corrected policy."""
    from starload.plans.retail import DWH_SALES_TXN_MASTER

    stored, _ = store_fact_safe(spark, sales_table, location_states, run_dir, on_state)
    return table_state(spark, stored, DWH_SALES_TXN_MASTER, Policy.safe())


def fact_folder(run_dir: str, d: _dt.date) -> str:
    """Where the corrected fact replay stores what the snapshot of ``d`` changed."""
    return f"{run_dir}/DWH_SALES_TXN_MASTER-safe/snap={d.isoformat()}"


def store_fact_safe(
    spark: SparkSession,
    sales_table: DataFrame,
    location_states: dict,
    run_dir: str,
    on_state: Callable[[_dt.date, DataFrame], None] | None = None,
) -> tuple[str, list[_dt.date]]:
    """Corrected fact replay: each snapshot looks up location keys in the
    corrected location dimension as it stood after the same snapshot date.

    ``location_states`` maps a snapshot date to that dimension's table.
    Returns the stored table's state and the dates of rejected snapshots.
    """
    from starload.operators.fact import PAIR, fact_changes
    from starload.plans.retail import DWH_SALES_TXN_MASTER as FACT
    from starload.plans.retail import SALES

    stored, refused_days, policy = "", [], Policy.safe()
    loc_dates = sorted(location_states)
    for d in snapshot_dates(sales_table):
        state = table_state(spark, stored, FACT, policy)
        src = load_source(feed_snapshot(sales_table, d), SALES, FACT)
        bad = src.where(too_long_any(_renamed_limits(SALES, FACT))).count()
        if bad:
            log.warning("%s %s: snapshot rejected, %d rows over their text limit", FACT.name, d, bad)
            refused_days.append(d)
        else:
            earlier = [x for x in loc_dates if x <= d]
            locations = location_states[earlier[-1]] if earlier else table_state(spark, "", _location_spec(), policy)
            changes, refused = fact_changes(state, src, locations)
            keep_refused(refused, PAIR, f"{run_dir}/quarantine/{FACT.name}/snap={d.isoformat()}")
            stored = store_load(spark, changes, stored, fact_folder(run_dir, d), FACT, policy)
        if on_state is not None:
            on_state(d, table_state(spark, stored, FACT, policy))
    return stored, refused_days


def _location_spec():
    from starload.plans.retail import DWH_LOCATION_LU

    return DWH_LOCATION_LU


def replay_states(spark: SparkSession, replay_fn, *args, **kwargs) -> dict:
    """Run a replay and return {snapshot date: table after it}; a date whose
    snapshot was rejected or aborted maps to the unchanged table."""
    states: dict = {}

    def keep(d, df):
        states[d] = df

    final = replay_fn(spark, *args, on_state=keep, **kwargs)
    return states, final
