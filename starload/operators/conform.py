"""Positional binding, typed casts and named projections.

Source feeds bind to staging and work tables by column position, and
their header names drift from the target's (``LOC_IS_ACTIVE_FLG`` lands in
``LOC_IS_ACTIVE``), so every rename here is positional and checks the
column count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import midnight, round_half_away, text_too_long
from starload.spec import FeedSpec


class ShapeError(ValueError):
    """A table of the wrong shape was bound to a target."""


def conform(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Rename column i to ``names[i]``; a different column count is an error."""
    if len(df.columns) != len(names):
        raise ShapeError(f"expecting {len(names)} columns but got {len(df.columns)}")
    return df.toDF(*names)


def cast_to(df: DataFrame, feed: FeedSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cast already-bound columns to the staging types.

    Integer columns listed in ``feed.rounded`` round halves away from zero;
    other columns use Spark's ANSI casts.  Columns named in ``carry`` are
    kept unchanged in front.
    """
    out = []
    for name, typ in feed.columns:
        c = F.col(name)
        if name in feed.rounded:
            out.append(round_half_away(c).alias(name))
        else:
            out.append(c.cast(typ).alias(name))
    return df.select(*carry, *out)


def staging(snapshot: DataFrame, feed: FeedSpec) -> DataFrame:
    """A feed snapshot bound by position and typed as its staging table."""
    return cast_to(conform(snapshot, feed.names), feed)


def too_long_any(feed: FeedSpec) -> Column:
    """TRUE when some text column of a row is over its limit."""
    parts = [text_too_long(F.col(c), n) for c, n in feed.text_limits]
    return reduce(lambda a, b: a | b, parts) if parts else F.lit(False)


def sales_work_casts(df: DataFrame) -> DataFrame:
    """The sales work table's casts on assignment: timestamps through a
    date (midnight, no zone shift), quantity through an integer to a float."""
    return df.withColumns(
        {
            "TXN_DT": midnight(F.col("TXN_DT")),
            "BUSINESS_DT": midnight(F.col("BUSINESS_DT")),
            "SALES_QUANTITY": round_half_away(F.col("SALES_QUANTITY")).cast("double"),
        }
    )


def project(df: DataFrame, mapping: dict[str, Column | str]) -> DataFrame:
    """Select named columns (or expressions) under the target's names."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])
