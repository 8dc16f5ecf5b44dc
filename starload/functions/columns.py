"""Column expressions shared by the loads.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Open-ended end time stamped on every live dimension row.
OPEN_END_TEXT = "2199-12-31 23:59:59.999999"


def open_end() -> Column:
    """The open-ended end literal as a zone-free timestamp."""
    return F.lit(OPEN_END_TEXT).cast("timestamp_ntz")


def as_of_literal(as_of: _dt.datetime | _dt.date | str) -> Column:
    """A run's load time as a zone-free timestamp literal.

    The value is passed as text so that neither the Python process's nor the
    Spark session's time zone can shift it.
    """
    if isinstance(as_of, _dt.datetime):
        text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, _dt.date):
        text = as_of.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def midnight(ts: Column) -> Column:
    """Midnight of a timestamp's own calendar date, without any zone shift."""
    return F.to_date(ts).cast("timestamp_ntz")


def day_key(ts: Column) -> Column:
    """The fact's day key: the transaction time truncated to its date."""
    return midnight(ts)


def concat_key(a: Column, b: Column) -> Column:
    """Two ids written as decimal text and joined without a separator.

    ``concat`` (not ``concat_ws``) so that a NULL operand gives NULL.
    """
    return F.concat(a.cast("string"), b.cast("string"))


def round_half_away(c: Column) -> Column:
    """Nearest integer, halves away from zero, as bigint (2.5 -> 3, -1.5 -> -2)."""
    return F.round(c.cast("double"), 0).cast("bigint")


def changed(old: dict[str, Column], new: dict[str, Column], null_safe: bool = False) -> Column:
    """True when some tracked column differs between an old and a new row.

    Plain mode is the SQL ``a <> b OR ...``: TRUE only when a column differs
    with both sides non-NULL, NULL when no column differs but some side is
    NULL.  Null-safe mode counts NULL versus a value as a difference and
    NULL versus NULL as equal, so it is never NULL.
    """
    if null_safe:
        parts = [~old[c].eqNullSafe(new[c]) for c in old]
    else:
        parts = [old[c] != new[c] for c in old]
    if not parts:
        return F.lit(False)
    return reduce(lambda a, b: a | b, parts)


def differs_strict(a: Column, b: Column) -> Column:
    """TRUE only when both sides are non-NULL and differ; never NULL."""
    return F.coalesce(a != b, F.lit(False))


def text_too_long(c: Column, limit: int) -> Column:
    """TRUE when a text is over its limit in characters; FALSE for NULL."""
    return F.coalesce(F.char_length(c) > F.lit(limit), F.lit(False))


def flag_value(flag: str, closed: bool) -> Column:
    if flag == "boolean":
        return F.lit(closed)
    return F.lit("Y" if closed else "N")


def yes_no(c: Column) -> Column:
    """'Y' for true, 'N' for false, NULL for NULL."""
    return F.when(c, F.lit("Y")).when(~c, F.lit("N"))


def row_json(df: DataFrame) -> Column:
    """The columns of ``df`` as a JSON object; timestamps as
    ``yyyy-MM-dd HH:mm:ss.SSSSSS`` and NULL kept as JSON null."""
    cols = []
    for n, t in df.dtypes:
        c = F.col(n)
        if t.startswith("timestamp"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif t == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(n))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
