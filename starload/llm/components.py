"""Connected components of a large graph, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import stored


def _hang_on_smallest(edges: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, are
    hung on the smallest node in sight.  Rows are (a, b) with a > b."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = up.groupBy("a").agg(F.min("b").alias("m"))
    return (
        up.join(least, "a")
        .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        .select("e.*")
        .where("a > b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that occurs in ``edges`` (a, b) except the
    roots themselves; a root is the smallest node of its component.

    Edges that are null or join a node to itself link nothing.  Each round is
    written to the shared checkpoint folder; the loop ends when a round
    leaves the edges as they were, which is when every component is a star.
    """
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or seen[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = seen
        now = stored(_hang_on_smallest(now), "edges")
