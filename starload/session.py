"""Where a run keeps the tables it materialises.

Iterative loads fold one snapshot after another; each intermediate table is
written to shared storage and read back, which cuts the lineage (a lost
executor recomputes from the last written state, not from the first
snapshot).  The folder is the cluster's ``spark.checkpoint.dir``; only a
local session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a narrow table that every executor may hold at once (about 250 MB).
FEW_ROWS = 4_000_000
#: Compression of stored tables: about a quarter smaller than Spark's default.
STORED_AS = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            root = tempfile.mkdtemp(prefix="starload-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/starload/{label}-{uuid.uuid4().hex[:12]}"


def empty_frame(spark: SparkSession, ddl: str) -> DataFrame:
    """An empty DataFrame of a DDL schema, built on the JVM side only."""
    schema = spark.createDataFrame([], ddl).schema
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back."""
    df.write.mode("overwrite").parquet(path, compression=STORED_AS)
    return df.sparkSession.read.parquet(path)


def are_few(keys: DataFrame) -> bool:
    """Whether every executor may hold all rows of ``keys``.  They are counted,
    since the optimizer only knows the size of the files that they come from."""
    return keys.count() <= FEW_ROWS


def broadcast_if_few(keys: DataFrame) -> DataFrame:
    """``keys`` for the small side of a join, sent to all executors if its rows
    are few, so that the large side is not shuffled."""
    return F.broadcast(keys) if are_few(keys) else keys
