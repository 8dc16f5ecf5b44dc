"""Reading feed tables and writing staging tables.

Feeds are Parquet tables holding several daily full snapshots, one per
``SNAP_DT``.  Staging tables are replaced whole on every load; a failed
load must leave the previous content readable, so a replacement is written
to a new folder first and only then becomes the current one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.conform import ShapeError, conform
from starload.session import STORED_AS, empty_frame


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the source folder, read from ``<dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name.lower()}.parquet")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at the path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_or_empty(spark: SparkSession, path: str | None, ddl: str) -> DataFrame:
    """The table at ``path``, or an empty table of that schema if absent."""
    if path:
        try:
            return spark.read.schema(ddl).parquet(path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
    return empty_frame(spark, ddl)


class StagingTable:
    """A staging table that is truncated and reloaded as a whole.

    Each load writes a new version folder; the current version only moves
    once the write has succeeded, so readers never see a half-loaded or
    emptied table.
    """

    def __init__(self, spark: SparkSession, root: str, ddl: str, text_limits: dict[str, int] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ddl = ddl
        self.names = [c.strip().split(" ")[0] for c in ddl.split(",")]
        self.limits = text_limits or {}
        self.version = 0
        self.folders: list[str] = []

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.ddl).parquet(*self.folders) if self.folders else empty_frame(self.spark, self.ddl)

    def replace(self, df: DataFrame, checked: bool = False) -> bool:
        """Truncate and reload from ``df`` (bound by position).  Returns
        False, leaving the old content, when a text breaks its limit
        (``checked`` says the caller has already verified the limits)."""
        df = conform(df, self.names)
        df = df.select(*[F.col(n).cast(t) for n, t in zip(self.names, self._types())])
        if self.limits and not checked:
            over = None
            for c, n in self.limits.items():
                cond = F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
                over = cond if over is None else over | cond
            if df.where(over).limit(1).count():
                return False
        self.version += 1
        path = f"{self.root}/v{self.version:05d}"
        df.write.mode("overwrite").parquet(path)
        self.folders = [path]
        return True

    def replace_unless(self, df: DataFrame, bad: str) -> int:
        """Truncate and reload from rows of the table's columns, unless the
        column ``bad`` marks some of them; returns how many.  They are counted
        in what was written, so that the rows are only computed once."""
        self.version += 1
        path = f"{self.root}/v{self.version:05d}"
        df.select(*self.names, bad).write.mode("overwrite").parquet(path, compression=STORED_AS)
        refused = self.spark.read.schema(f"{bad} boolean").parquet(path).where(bad).count()
        if not refused:
            self.folders = [path]
        return refused

    def append(self, df: DataFrame) -> None:
        """Add rows by position (an ``INSERT ... SELECT`` into this table).
        Only the new rows are written."""
        if len(df.columns) != len(self.names):
            raise ShapeError(f"expecting {len(self.names)} columns but got {len(df.columns)}")
        rows = conform(df, self.names).select(*[F.col(n).cast(t) for n, t in zip(self.names, self._types())])
        self.version += 1
        path = f"{self.root}/v{self.version:05d}"
        rows.write.mode("overwrite").parquet(path)
        self.folders = [*self.folders, path]

    def _types(self) -> list[str]:
        return [" ".join(c.strip().split(" ")[1:]) for c in self.ddl.split(",")]


def ensure_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The table stored at ``path``, created empty with these columns if it is
    absent.  An existing table is kept with its rows and columns."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
    empty_frame(spark, ddl).coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows by position to the table stored at ``path``, in its types."""
    table = df.sparkSession.read.parquet(path)
    rows = conform(df, table.columns)
    rows.select(*[F.col(n).cast(t) for n, t in table.dtypes]).write.mode("append").parquet(path)
