"""Text quality rules whose thresholds have a guaranteed false-rejection rate.

Each rule compares one share of a text (symbols, repeated lines, repeated word
windows, ...) with a cutoff.  Cutoffs come from labelled documents.  In every
stratum of text length, the rules are tightened along one path: the first rule
step by step to zero, then the next one.  The path is followed for as long as
an exact binomial bound proves that all rules together reject at most ``risk``
of the stratum's good documents.  It is the same whatever the documents are, so
its steps need no correction for multiple tests; the error probability is
divided over the strata, so that all chosen cutoffs hold at once.

Everything is DataFrame expressions; texts never leave the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import stored, table

WORD = r"[^\x20\x09-\x0D]+"
#: Shares in steps of 1/STEPS are the candidate cutoffs.
STEPS = 40
#: Strata by number of words: each holds texts from its bound on.
STRATA = (0, 200, 1_000)
RISK, ERROR = 0.01, 0.05


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body).getItem(0)


def repeated_window_words(words: Column, n: int = 3) -> Column:
    """Words that lie in a window of ``n`` words found at least twice.

    Windows are sorted by hash to find the repeated ones, and the positions
    of those are sorted to count each word once.
    """

    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.lit(n), F.coalesce(b - a, F.lit(n))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def among(windows: Column) -> Column:
        def starts(ordered: Column) -> Column:
            same = F.transform(
                ordered,
                lambda w, i: F.when(
                    (F.get(ordered, i - 1)["h"] == w["h"]) | (F.get(ordered, i + 1)["h"] == w["h"]), w["i"]
                ),
            )
            return F.sort_array(F.array_compact(same))

        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        repeated = _let(_let(F.sort_array(placed), starts), covered)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(repeated)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - n), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)])
    )
    return F.when(F.size(words) < n, F.lit(0).cast("long")).otherwise(_let(hashes, among))


def text_features(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and counts for each row: words, characters in words, symbols,
    lines with a word that repeat an earlier line, words in repeated windows
    of three, and digits and capitals.  Null and blank texts count zero."""
    text = F.coalesce(docs[text_col], F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))

    def kept_characters(drop: str) -> Column:
        return F.length(text) - F.length(F.translate(text, drop, ""))

    measured = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words")))
    repeats = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.select(
        *[docs[k] for k in keys],
        measured.alias("m"),
        kept_characters(" \t\n\x0b\x0c\r").alias("n_blank"),
        F.length(text).alias("n_chars"),
        kept_characters("#*$%&|<>").cast("long").alias("n_symbols"),
        repeats.cast("long").alias("n_dup_lines"),
        kept_characters("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        F.size(F.split(text, "\n", -1)).alias("n_lines"),
    ).select(
        *keys, "m.*", (F.col("n_chars") - F.col("n_blank")).cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines", "n_capitals", "n_lines",
    )


#: The share that each rule limits, in the order in which rules are tightened.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
    "repeated_words": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "repeated_lines": lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    "capitals": lambda: F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
}


def base_failed() -> Column:
    """Under fifty words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _stratum() -> Column:
    return sum((F.col("n_words") >= bound).cast("int") for bound in STRATA) - 1


def rejection_bound(rejected: int, good: int, error: float) -> float:
    """Exact upper confidence bound of a rejection rate: the rate at which so
    few rejections among ``good`` documents have the probability ``error``."""
    if rejected >= good:
        return 1.0

    def at_most(p: float) -> float:
        logs = (
            math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * math.log(p) + (good - k) * math.log1p(-p)
            for k in range(rejected + 1)
        )
        return math.fsum(map(math.exp, logs))

    low, high = 1e-12, 1 - 1e-12
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most(middle) > error else (low, middle)
    return high


def _rejected_at() -> Column:
    """The step of the path from which on a text is rejected, NULL if none."""
    steps = []
    for place, share in enumerate(RULES.values()):
        over = F.least(F.ceil(share() * STEPS), F.lit(STEPS)).cast("int")
        steps.append(F.when(over > 0, (place + 1) * STEPS - over + 1))
    return F.least(*steps)


def choose_cutoffs(features: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> dict[tuple[str, int], float]:
    """The cutoff of each rule and stratum that some cutoff is proven for.

    A text is rejected when its share is over the cutoff.  Only good documents
    decide, repeated rows of one counting once; they are counted per step of
    the path in Spark, so no row leaves it.
    """
    good = features.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id").where(~base_failed())
    good = good.dropDuplicates(["doc_id"]).select(_stratum().alias("stratum"), _rejected_at().alias("step"))
    held: dict[int, dict[int | None, int]] = {}
    for row in good.groupBy("stratum", "step").count().collect():
        held.setdefault(row["stratum"], {})[row["step"]] = row["count"]
    cutoffs = {}
    for stratum, by_step in held.items():
        total, rejected = sum(by_step.values()), 0
        for step in range(1, len(RULES) * STEPS + 1):
            rejected += by_step.get(step, 0)
            if rejection_bound(rejected, total, error / len(STRATA)) > risk:
                break
            place, tightened = divmod(step - 1, STEPS)
            cutoffs[list(RULES)[place], stratum] = (STEPS - 1 - tightened) / STEPS
    return cutoffs


def judged(features: DataFrame, cutoffs: dict[tuple[str, int], float]) -> DataFrame:
    """``features`` with ``base_failed`` and ``kept``."""
    over = F.lit(False)
    for (rule, stratum), cutoff in sorted(cutoffs.items()):
        over = over | ((_stratum() == stratum) & (RULES[rule]() > cutoff))
    return features.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~over)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents do the quality rules keep?"""
    features = stored(text_features(table(spark, folder, "documents"), ["doc_id"]), "features")
    cutoffs = choose_cutoffs(features, table(spark, folder, "labels"))
    return judged(features, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
