"""Exact top-k search by integer inner product, block by block.

Vectors are quantised to integers and dealt into blocks.  A block has a
forward index (the matrix of its vectors) and, per dimension, its largest and
smallest value.  For a query, the products with these extremes add up to a
bound that no vector of the block can exceed.  Each query takes the blocks in
falling order of their bounds and stops at the first bound under its k-th
score, so skipped blocks cannot hold a result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.frames import stored, table

#: Vectors in a block, blocks searched by one task, and queries of one task.
BLOCK_ROWS, SHARD_BLOCKS, CHUNK_QUERIES = 256, 32, 1_024
EXACT_IN_DOUBLE = 2.0**53


def quantised(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) per component; null if one is null or not finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable & (F.size(vector) > 0), F.transform(numbers, lambda x: F.floor(x * scale)))


def _products(block: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, in floating point only where that is exact."""
    if float(np.abs(block).max(initial=0)) * float(np.abs(query).sum()) < EXACT_IN_DOUBLE:
        return (block.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    return block @ query


def search_blocks(
    ids: list[np.ndarray], blocks: list[np.ndarray], high: np.ndarray, low: np.ndarray, query_id: int, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors but the query's own, by
    falling score, then id.  ``high`` and ``low`` are the blocks' extremes."""
    bounds = np.maximum(high * query, low * query).sum(axis=1)
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    for b in np.argsort(-bounds, kind="stable"):
        if len(best) == k and bounds[b] < best[-1]:
            break
        scores = _products(blocks[b], query)
        near = ids[b] != query_id
        if len(best) == k:
            near &= scores >= best[-1]
        if near.any():
            best, best_ids = np.concatenate([best, scores[near]]), np.concatenate([best_ids, ids[b][near]])
            order = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[order], best_ids[order]
    return best_ids, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` its ``k``
    best rows of ``vectors`` with another id, ties to the smaller id.

    Vectors that are null, empty, or hold a null or non-finite component take
    no part, nor do rows without an id; neither do vectors whose length is
    not the query's.  A repeated row is a candidate as often as it occurs.
    A repeated query row is searched once and has one result; queries with one
    id and different vectors share one ranking.
    """

    def ready(df: DataFrame) -> DataFrame:
        rows = df.select(df[id_col].cast("long").alias("id"), quantised(df[vector_col]).alias("v")).where("id is not null and v is not null")
        return rows.withColumn("size", F.size("v"))

    entries, asked = stored(ready(vectors), "vectors"), stored(ready(queries).distinct(), "queries")
    shards = max(1, -(-entries.count() // (BLOCK_ROWS * SHARD_BLOCKS)))
    chunks = max(1, -(-asked.count() // CHUNK_QUERIES))
    place = F.pmod(F.xxhash64("id", "v"), F.lit(1 << 40))
    dealt = entries.select("*", F.lit(False).alias("asks"), (place % shards).cast("int").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    sent = asked.select("*", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), (place % chunks).cast("int").alias("chunk"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        rows = rows.sort_values("id", kind="stable")
        asks = rows["asks"].to_numpy(bool)
        if not asks.all() and asks.any():
            ids, index = rows["id"].to_numpy()[~asks], np.stack(rows["v"].to_numpy()[~asks])
            cuts = range(0, len(ids), BLOCK_ROWS)
            ids, blocks = [ids[i : i + BLOCK_ROWS] for i in cuts], [index[i : i + BLOCK_ROWS] for i in cuts]
            high, low = np.stack([b.max(axis=0) for b in blocks]), np.stack([b.min(axis=0) for b in blocks])
            for query_id, query in zip(rows["id"][asks], rows["v"][asks]):
                near, scores = search_blocks(ids, blocks, high, low, query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = dealt.unionByName(sent).groupBy("size", "shard", "chunk").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings are closest to every twentieth one?"""
    vectors = table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
