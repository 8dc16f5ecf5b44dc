"""Whole-view extraction in parallel slices.

The extraction reads a source view completely, with no filter or
watermark.  Over JDBC the view is read in slices of a numeric column, one
query per slice; the first slice also takes the NULLs, so every row is read
exactly once whatever the bounds.  The same slicing can be applied to a
file-based source (each slice's filter reaches the Parquet scan).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def slice_bounds(lower: int, upper: int, n: int) -> list[int]:
    """Inner boundaries splitting [lower, upper] into ``n`` even slices."""
    if n <= 1 or upper <= lower:
        return []
    step = (upper - lower) / n
    return sorted({int(lower + step * i) for i in range(1, n)})


def slice_predicates(column: str, bounds: list[int]) -> list[str]:
    """SQL predicates, one per slice, that together cover every row once."""
    if not bounds:
        return ["1 = 1"]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def extract_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    bounds: list[int],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole source view over JDBC, one partition per slice."""
    return spark.read.jdbc(url, table, predicates=slice_predicates(column, bounds), properties=properties or {})


def extract_sliced(df: DataFrame, column: str, bounds: list[int]) -> DataFrame:
    """The same slicing over any DataFrame source: the union of the slices
    (each a pushed-down range filter) is every row exactly once."""
    parts = [df.where(F.expr(p)) for p in slice_predicates(column, bounds)]
    return reduce(lambda a, b: a.unionByName(b), parts)
