"""Near-duplicate documents by SimHash.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its
word shingles.  Two fingerprints are linked when at most two bits differ, and
documents belong together when links lead from one to the other.

Links are found without comparing pairs:

1. Each distinct fingerprint is embedded as 32 bit counts, one per two-bit
   segment.  The Manhattan distance of two embeddings is never more
   than the number of differing bits, so linked fingerprints have embeddings
   at most two steps apart on the grid of counts.  Everyone enters his own
   cell and the cells one step away; two within two steps meet in some cell.
2. Whoever met somebody is verified exactly.  Two 64-bit words differ in at
   most two bits just when some word is within one bit of both.  Candidates
   therefore enter all words within one bit, and those who share a word are
   linked to its smallest entrant.  At most 65 fingerprints can share a word,
   so the work stays linear however many near copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.frames import spare_name, stored, table

SEGMENTS = 32
BLOCK = 1 << 17


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of one text, as an unsigned 64-bit number; zero without words.

    A-Z are lower-cased and ASCII white space separates words.  Shingles
    count as often as they occur; a text of fewer words is one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    runs = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else iter([b" ".join(found)])
    n = max(1, len(found) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in runs), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        ones += np.unpackbits(hashes[i : i + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint_column(text: Column, words: int = 3, seed: int = 42) -> Column:
    """The fingerprint of each text as a signed 64-bit column."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words, seed) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _signed(word: int) -> Column:
    return F.lit(word - (1 << 64) if word >> 63 else word).cast("long")


def _bit_counts(x: Column) -> Column:
    """Bits set in each two-bit segment, written in the same segment."""
    low = _signed(0x5555555555555555)
    right, left = x.bitwiseAND(low), F.shiftrightunsigned(x, 1).bitwiseAND(low)
    return F.shiftleft(right.bitwiseAND(left), 1).bitwiseOR(right.bitwiseXOR(left))


def _cells(counts: Column) -> Column:
    """The cell of an embedding and all cells one step away.  Flipping the low
    bit of a segment steps between 0 and 1, flipping both between 1 and 2."""
    near = [counts]
    for i in range(SEGMENTS):
        here = F.shiftrightunsigned(counts, 2 * i).bitwiseAND(F.lit(3))
        near += [F.when(here < 2, counts.bitwiseXOR(_signed(1 << 2 * i))), F.when(here > 0, counts.bitwiseXOR(_signed(3 << 2 * i)))]
    return F.array_compact(F.array(*near))


def _words_within_one_bit(x: Column) -> Column:
    return F.array(x, *[x.bitwiseXOR(_signed(1 << i)) for i in range(64)])


def links(fingerprints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all of the distinct ``fp`` values whose
    distance is at most two bits, directly or through a common neighbour."""
    entries = fingerprints.select("fp", F.explode(_cells(_bit_counts(F.col("fp")))).alias("cell"))
    shared = entries.groupBy("cell").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    met = entries.join(shared.select("cell"), "cell", "left_semi").select("fp").distinct()
    return (
        met.select("fp", F.explode(_words_within_one_bit(F.col("fp"))).alias("word"))
        .groupBy("word")
        .agg(F.collect_set("fp").alias("near"))
        .where(F.size("near") > 1)
        .select(F.explode("near").alias("a"), F.array_min("near").alias("b"))
        .where("a != b")
        .distinct()
    )


def _grouped(rows: DataFrame) -> DataFrame:
    """(fp, first) of rows (id, content, fp): the smallest (id, content) of
    the component that each distinct fingerprint belongs to."""
    named_first = F.struct(F.col("id").isNull().alias("nameless"), "id", "content")
    firsts = rows.groupBy("fp").agg(F.min(named_first).alias("first"))
    firsts = stored(firsts, "fingerprints")
    roots = connected_components(links(firsts.select("fp")))
    rooted = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return rooted.select("fp", "root").join(smallest, "root").select("fp", "first")


def _fingerprinted(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    text = docs[text_col]
    return stored(
        docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("content"), fingerprint_column(text, words).alias("fp")),
        "simhash",
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest id in its group.

    Null and blank texts have fingerprint zero and are linked like others;
    repeated rows each get their row; null ids are never a group's smallest
    id unless the group has no other.  Other columns are not read.
    """
    rows = _fingerprinted(docs, id_col, text_col, words)
    return rows.join(_grouped(rows), "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: the one
    with the smallest id, or one without an id if the group has no other."""
    keep = _grouped(_fingerprinted(docs, id_col, text_col, words)).select("first.id", "first.content").distinct()
    content, row = spare_name(docs, "content"), spare_name(docs, "row")
    keep = keep.select(F.col("content").alias(content), F.xxhash64("id", "content").alias(row))
    marked = docs.withColumn(content, F.xxhash64(docs[text_col]))
    marked = marked.withColumn(row, F.xxhash64(id_col, content))
    # Both steps have the same keys, so that texts are shuffled once.
    return marked.join(keep, [content, row], "left_semi").dropDuplicates([content, row]).select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return near_duplicate_groups(table(spark, folder, "documents"))
