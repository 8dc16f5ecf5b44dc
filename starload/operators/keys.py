"""Key bases, global ranks and surrogate keys.

A rank over the whole input is what the legacy key formula needs
(``MAX(id) + RANK() OVER (ORDER BY id)``).  Spark plans an unpartitioned
window on a single task, which does not survive a large table, so the rank
is computed in ordered buckets instead:

1. count rows per distinct ordering key (partial aggregation, so a hot key
   costs one row after the map side);
2. cut the key range at boundaries taken from one ``approxQuantile`` call;
   the boundaries only balance work and never change the
   result, because each distinct key lands in exactly one bucket.  Where keys
   have two columns and many share the first, that value's keys are cut again
   along the second;
3. inside each bucket a window gives the rows before each key; a bucket
   total table (one row per bucket, so its size is bounded by the bucket
   count) is broadcast to add the rows in earlier buckets;
4. the rank per distinct key is joined back to the rows.

``rank = 1 + rows before`` and ``dense rank = 1 + distinct keys before``.
NULL keys sort last.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import FEW_ROWS, materialize

#: The column that says which part of the order a row belongs to.
BUCKET = "_rk_bucket"
_N = "_rk_n"
_WHOLE = ("bigint", "int", "smallint", "tinyint")


def key_base(col: Column) -> Column:
    """Aggregate: largest non-negative value, or 0 when there is none."""
    return F.coalesce(F.max(F.when(col >= 0, col)), F.lit(0)).cast("bigint")


def nonnegative(df: DataFrame, id_col: str) -> DataFrame:
    """Rows whose id is non-NULL and at least 0 (the rows a key base sees)."""
    return df.where(F.col(id_col) >= 0)


def _bucket_expr(col: Column, bounds: list) -> Column:
    """Index of the bucket holding ``col``: the number of bounds <= value.

    Built as a balanced CASE tree over literal bounds, so it is a plain
    codegen expression with log2(len(bounds)) comparisons per row.
    """

    def build(lo: int, hi: int) -> Column:
        # returns count of bounds[i] <= col for i in [lo, hi), offset by lo
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return F.when(col.isNull(), F.lit(len(bounds) + 1)).otherwise(build(0, len(bounds)))


def _default_buckets(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def bucket_bounds(df: DataFrame, cols: list[str], buckets: int) -> dict[str, list]:
    """Values that cut each column into buckets of about equal row counts,
    for all columns in one pass.  A value is never split over two buckets."""
    shares = [i / buckets for i in range(1, buckets)]
    if not shares:
        return {c: [] for c in cols}
    types = dict(df.dtypes)
    found = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).approxQuantile(cols, shares, 1.0 / (4 * buckets))
    return {c: sorted({int(v) if types[c] in _WHOLE else v for v in values}) for c, values in zip(cols, found)}


def pair_buckets(keys: DataFrame, first: str, second: str, buckets: int) -> Column:
    """Buckets for keys of two columns, in their order.  A value of the first
    column that would fill several buckets is spread along the second one."""
    shares = [i / buckets for i in range(1, buckets)]
    cuts = keys.select(F.col(first).cast("double").alias(first)).approxQuantile(first, shares, 1.0 / (4 * buckets)) if shares else []
    types = dict(keys.dtypes)
    cuts = [int(v) if types[first] in _WHOLE else v for v in cuts]
    # At most one value in three cuts: their number is bounded by the buckets'.
    hot = {v: n for v, n in Counter(cuts).items() if n > 2}
    bucket = _bucket_expr(F.col(first), sorted(set(cuts)))
    if not hot or types[second] not in (*_WHOLE, "double"):
        return bucket
    inner = keys.where(F.col(first).isin(list(hot))).groupBy(first).agg(F.percentile_approx(second, shares, 10 * buckets).alias("cuts"))
    place = F.when(F.lit(False), 0)
    for value, found in inner.collect():
        step = max(1, len(shares) // hot[value])
        place = place.when(F.col(first) == F.lit(value), _bucket_expr(F.col(second), sorted(set((found or [])[::step]))))
    return bucket * (buckets + 2) + place.otherwise(buckets + 1)


def rank_keys(
    keys: DataFrame,
    order_cols: list[str],
    out: str,
    dense: bool = False,
    weight: str | None = None,
    buckets: int | None = None,
    bounds: list | None = None,
) -> DataFrame:
    """Rank rows that are already distinct on ``order_cols``.

    ``weight`` names a column holding how many input rows each key stands
    for (used by the non-dense rank); without it every key counts once.
    ``bounds`` gives the buckets of the first column, if the caller has them.
    Returns ``keys`` with the extra column ``out``.
    """
    first = order_cols[0]
    n = F.lit(1).cast("bigint") if (dense or weight is None) else F.col(weight).cast("bigint")
    keys = keys.withColumn(_N, n)
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    buckets = buckets or _default_buckets(keys)
    if bounds is None and len(order_cols) > 1:
        bucket = pair_buckets(keys, *order_cols[:2], buckets)
    else:
        bucket = _bucket_expr(F.col(first), bucket_bounds(keys, [first], buckets)[first] if bounds is None else bounds)
    keyed = keys.withColumn(BUCKET, bucket)
    w = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_rk_before", F.coalesce(F.sum(_N).over(w), F.lit(0)))
    totals = keyed.groupBy(BUCKET).agg(F.sum(_N).alias("_rk_tot"))
    # One row per bucket: bounded by the bucket count, so safe to broadcast.
    wt = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(BUCKET, F.coalesce(F.sum("_rk_tot").over(wt), F.lit(0)).alias("_rk_off"))
    ranked = keyed.join(F.broadcast(offsets), BUCKET, "left")
    return ranked.withColumn(out, (F.lit(1) + F.col("_rk_off") + F.col("_rk_before")).cast("bigint")).drop(
        _N, BUCKET, "_rk_before", "_rk_off"
    )


def by_pair(rows: DataFrame, first: str, second: str, keys: DataFrame) -> DataFrame:
    """``rows`` brought together in buckets of two columns' order, cut so that
    ``keys`` are spread evenly.  Grouping them by ``BUCKET`` and both columns,
    and ranking the result with ``rank_pairs``, moves no row again."""
    return rows.withColumn(BUCKET, pair_buckets(keys, first, second, _default_buckets(keys))).repartition(BUCKET)


def rank_pairs(
    rows: DataFrame, first: str, second: str, fresh: Column, out: str, out_first: str, ranked: Column | None = None, path: str | None = None
) -> DataFrame:
    """Rank rows that are distinct on two columns, and what they share.

    Adds ``out``, the rank by (``first``, ``second``), and ``out_first``, the
    dense rank of ``first`` among its values for which ``fresh`` is true (it is
    the same for all rows of a value).  Both come from one shuffle of the rows,
    or from none after ``by_pair``.  Rows for which ``ranked`` is not true are
    kept without ranks and do not count.  ``path`` names a folder for the placed
    rows, so that they are not computed twice.
    """
    if BUCKET not in rows.columns:
        rows = by_pair(rows, first, second, rows.select(first, second))
    ranked = F.lit(True) if ranked is None else ranked
    order = Window.partitionBy(BUCKET).orderBy(first, second).rowsBetween(Window.unboundedPreceding, 0)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_rk_first", F.when(ranked & fresh, F.col(first)))
    begins = F.col("_rk_first").isNotNull() & ~F.col("_rk_first").eqNullSafe(F.last("_rk_first", ignorenulls=True).over(earlier))
    placed = placed.withColumn("_rk_begins", begins.cast("int")).withColumns(
        {"_rk_row": F.when(ranked, F.count_if(ranked).over(order)), "_rk_value": F.sum("_rk_begins").over(order)}
    )
    if path is not None:
        placed = materialize(placed.drop("_rk_begins"), path)
    # One row per bucket from here.  A value that goes on from the bucket
    # before is counted there.
    totals = placed.groupBy(BUCKET).agg(
        F.coalesce(F.max("_rk_row"), F.lit(0)).alias("n"), F.max("_rk_value").alias("values"), F.min("_rk_first").alias("low"), F.max("_rk_first").alias("high")
    )
    by_bucket = Window.orderBy(BUCKET)
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.coalesce(F.col("low") == F.max("high").over(before), F.lit(False)).cast("int")
    totals = totals.withColumn("again", goes_on)
    offsets = totals.select(
        BUCKET,
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_rk_rows"),
        (F.coalesce(F.sum("values").over(before), F.lit(0)) - F.sum("again").over(by_bucket)).alias("_rk_values"),
    )
    return placed.join(F.broadcast(offsets), BUCKET).select(
        *[c for c in rows.columns if c != BUCKET],
        (F.col("_rk_rows") + F.col("_rk_row")).cast("bigint").alias(out),
        F.when(F.col("_rk_first").isNotNull(), F.col("_rk_values") + F.col("_rk_value")).cast("bigint").alias(out_first),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in cols])


def global_rank(
    df: DataFrame,
    order_cols: str | list[str],
    out: str = "RNK",
    dense: bool = False,
    buckets: int | None = None,
    bounds: list | None = None,
    few: bool = False,
) -> DataFrame:
    """Add ``out``: the rank (or dense rank) of each row by ``order_cols``.

    Ties share a rank; the plain rank leaves gaps after them, the dense rank
    does not.  NULLs sort last.  Equal to ``rank()``/``dense_rank()`` over an
    unpartitioned window, but computed without moving all rows to one task.
    ``few`` says that the distinct keys are few: their ranks are broadcast then,
    and the rows stay where they are.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    keys = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rk_w"))
    ranked = rank_keys(keys, cols, out, dense=dense, weight="_rk_w", buckets=buckets, bounds=bounds).drop("_rk_w")
    return _null_safe_join(df, F.broadcast(ranked) if few else ranked, cols)


def assign_keys(
    new_rows: DataFrame,
    rules,
    bases: dict[str, int],
    buckets: int | None = None,
) -> DataFrame:
    """Give inserted rows their surrogate keys: ``base + rank`` per rule.

    ``bases`` maps each rule's key name to its base (the snapshot's largest
    non-negative id in the legacy formula, or the target's largest key).
    """
    out = new_rows
    ranked_on = list({r.rank_on: None for r in rules})
    bounds = bucket_bounds(new_rows, ranked_on, buckets or _default_buckets(new_rows))
    few = dict.fromkeys(ranked_on, False)
    if len(rules) > 1:
        # Each further rule would move all rows once more.
        values = new_rows.agg(*[F.approx_count_distinct(c).alias(c) for c in ranked_on]).collect()[0]
        few = {c: values[c] <= FEW_ROWS for c in ranked_on}
    for rule in rules:
        out = global_rank(out, rule.rank_on, out=f"_rank_{rule.name}", dense=rule.dense, bounds=bounds[rule.rank_on], few=few[rule.rank_on])
        out = out.withColumn(rule.name, (F.lit(bases[rule.name]) + F.col(f"_rank_{rule.name}")).cast("bigint")).drop(
            f"_rank_{rule.name}"
        )
    return out
