"""Reading input tables and cutting lineage for the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.session import materialize, new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs a re-read and not a
    second run of everything above.
    """
    return materialize(df, new_run_dir(df.sparkSession, label))


def spare_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
