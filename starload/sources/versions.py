"""Stored tables whose loads write only the rows that they change.

A table is a list of folders.  The first one holds every row as it was when
that folder was written; each later one holds what one load inserted (``I``),
changed (``U``) or closed (``C``), as ``CHANGE_TYPE`` says.  A changed row
replaces all older rows of its key when the table is read.

Reading joins the rows with the changed keys, which are few as long as the
table is written whole now and then; they are broadcast then, and the rows stay
where they are.  Folders are never altered, so a table can be read as it was after
any load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import STORED_AS, broadcast_if_few, empty_frame

CHANGE = "CHANGE_TYPE"
#: Loads after which a table is written whole again.
WHOLE_AFTER = 8


def folders_of(state: str) -> list[str]:
    """The folders that a progress mark names, oldest first."""
    return state.split("\n") if state else []


def read_changes(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """The rows of one folder with their ``CHANGE_TYPE``."""
    return spark.read.schema(f"{ddl}, {CHANGE} string").parquet(folder)


def current_rows(spark: SparkSession, state: str, ddl: str, key: Column) -> DataFrame:
    """The table as it is after the last folder of ``state``."""
    parts = [read_changes(spark, f, ddl).withColumn("_version", F.lit(i)) for i, f in enumerate(folders_of(state))]
    if not parts:
        return empty_frame(spark, ddl)
    rows = reduce(DataFrame.union, parts)
    if len(parts) > 1:
        changed = reduce(DataFrame.union, parts[1:]).where(F.col(CHANGE) != "I")
        newest = broadcast_if_few(changed.groupBy(key.alias("_key")).agg(F.max("_version").alias("_newest")))
        rows = rows.withColumn("_key", key).join(newest, "_key", "left").where("_newest IS NULL OR _version >= _newest")
    return rows.drop("_key", "_newest", "_version", CHANGE)


def write_changes(spark: SparkSession, changes: DataFrame, state: str, folder: str, ddl: str, key: Column, whole_after: int = WHOLE_AFTER) -> str:
    """Add one load's changes to the table of ``state``; returns its new state.

    After ``whole_after`` loads the table is written whole, beside the changes,
    and later reads start from there.
    """
    changes.write.mode("overwrite").parquet(folder, compression=STORED_AS)
    state = "\n".join([*folders_of(state), folder])
    if len(folders_of(state)) <= whole_after:
        return state
    current_rows(spark, state, ddl, key).write.mode("overwrite").parquet(f"{folder}-whole", compression=STORED_AS)
    return f"{folder}-whole"
