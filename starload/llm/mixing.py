"""Mixing sources to target weights, to the word.

Every source has a budget of words.  Whole passes over the source come first.
What is left of the budget is a subset-sum problem over the counts of
documents of each exact length: each length gives its share, rounded down, and
a bounded-knapsack table picks the lengths that fill the rest.  The counts are
then met by documents in a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.frames import stored, table

WORD = r"[^\x20\x09-\x0D]+"
#: Largest remaining budget, in words, that the knapsack table covers.
TABLE_WORDS = 1 << 16
#: Parts in which documents of one source and length are put in order.
SLOTS = 64


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Divide ``total`` by weight; no share exceeds ``most`` times its size,
    and what is cut off goes to the others by weight until all fit."""
    capped: set[int] = set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        rest = total - sum(most * sizes[i] for i in capped)
        unit = rest / sum(weights[i] for i in free) if free else 0.0
        over = {i for i in free if weights[i] * unit > most * sizes[i]}
        if not over:
            return [float(most * sizes[i]) if i in capped else weights[i] * unit for i in range(len(sizes))]
        capped |= over


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as
    near to ``budget`` as possible without passing it (up to the bound of the
    knapsack table)."""
    size = int((lengths * counts).sum())
    if budget >= size:
        return counts.copy()
    taken = (counts * (budget / size)).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    order = np.argsort(-lengths, kind="stable")
    for i in order:
        if left <= TABLE_WORDS:
            break
        if lengths[i]:
            more = min(int(counts[i] - taken[i]), (left - TABLE_WORDS // 2) // int(lengths[i]))
            taken[i] += max(0, more)
            left -= max(0, more) * int(lengths[i])
    if left > TABLE_WORDS:
        # Spare documents are all longer than half of what is left: one fits at most.
        fitting = [i for i in order if taken[i] < counts[i] and 0 < lengths[i] <= left]
        taken[fitting[:1]] += 1
        return taken
    # by[s]: the item that first reached the sum s; -1 for none
    by = np.full(left + 1, -1, np.int64)
    by[0] = 0
    items: list[tuple[int, int]] = [(0, 0)]
    for i in order:
        spare, step = int(counts[i] - taken[i]), 1
        while spare and 0 < lengths[i] <= left and by[left] < 0:
            n = min(step, spare)
            words = n * int(lengths[i])
            if words > left:
                break
            fresh = np.flatnonzero((by[: left + 1 - words] >= 0) & (by[words:] < 0)) + words
            by[fresh] = len(items)
            items.append((i, n))
            spare, step = spare - n, 2 * step
    at = int(np.flatnonzero(by >= 0)[-1])
    while at:
        i, n = items[by[at]]
        taken[i] += n
        at -= n * int(lengths[i])
    return taken


def _plan(lengths: DataFrame) -> DataFrame:
    """Passes and picks for each length of each source; a task holds one
    source's lengths, of which there are no more than its longest text has
    words."""

    def of_source(rows: pd.DataFrame) -> pd.DataFrame:
        size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        passes = int(target // size) if size else 0
        rows = rows.sort_values("size")
        picks = fit_counts(rows["size"].to_numpy(), rows["n"].to_numpy(), round(target) - passes * size)
        return rows.assign(passes=passes, picks=picks)[["source", "size", "source_size", "target", "passes", "picks"]]

    schema = "source string, size long, source_size long, target double, passes long, picks long"
    return lengths.groupBy("source").applyInPandas(of_source, schema)


def with_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 7,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """(row, size, source_size, target, copies) for each row of ``docs``.

    Sources by code point, null last, have the ``weights`` in turn and share
    ``share`` times all words; none gets more than ``most`` times its own.
    ``row`` holds the input row, or its columns ``carry`` alone, and
    ``copies`` says how often the mix takes it.
    Texts without words have size zero; they are taken as often as the whole
    passes of their source.  Repeated rows count one by one.
    """
    text = docs[text_col]
    marked = docs.select(
        F.struct(*[docs[c] for c in carry or docs.columns]).alias("row"),
        # A mark sets names apart from null, so that plain joins find both.
        F.coalesce(F.concat(F.lit("="), docs[source_col].cast("string")), F.lit("")).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), docs[id_col].cast("string"), text).alias("place"),
    ).withColumn("slot", F.pmod("place", F.lit(SLOTS)).cast("int"))
    counts = stored(marked.groupBy("source", "size", "slot").agg(F.count("*").alias("n")), "lengths")
    sums = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).collect()
    sums.sort(key=lambda r: (not r["source"], r["source"].encode()))
    sizes = [r["source_size"] for r in sums]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sums))], share * sum(sizes), most)
    budgets = docs.sparkSession.createDataFrame(
        [(r["source"], s, t) for r, s, t in zip(sums, sizes, targets)], "source string, source_size long, target double"
    )
    known = counts.groupBy("source", "size").agg(F.sum("n").alias("n")).join(F.broadcast(budgets), "source")
    earlier = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("source", "size", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    quotas = _plan(known).join(before, ["source", "size"]).withColumn("quota", F.col("picks") - F.col("before"))
    quotas = stored(quotas.drop("picks", "before"), "quotas")
    place = ["source", "size", "slot"]
    ranked = marked.withColumn("rank", F.row_number().over(Window.partitionBy(*place).orderBy("place")))
    copies = F.col("passes") + (F.col("rank") <= F.col("quota")).cast("long")
    return ranked.join(quotas, place).select("row", "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    taken = with_copies(docs, **settings).where("copies > 0")
    return taken.select("row", F.explode(F.expr("array_repeat(0, int(copies))"))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document does the weighted mix take?"""
    return with_copies(table(spark, folder, "documents"), carry=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
