"""Near-duplicate documents by the overlap of their word shingles.

Two documents are linked when their sets of word shingles overlap by at least a
given share of their union (Jaccard similarity), and belong together when links
lead from one to the other.

1. Equal sets count once: everything below works on distinct sets.
2. A set is sketched as HyperMinHash registers.  Each register stands for one
   hash function and keeps the smallest hash of the set, shortened to its
   number of leading zeros and the ten bits after the first one.
3. Bands of six registers are the keys under which sets meet.  At a similarity
   of 0.85, two sets share none of the 32 keys once in some million cases.
4. Each key's sets are led by the one that meets most others overall, which is
   the one nearest to the middle of its group.  Each set is compared with the
   leader it shares most keys with.  That settles nearly all of a group in as
   many comparisons as it has members.
5. Where sets of different groups still share a key, their registers are
   compared with each other, and the sets themselves if those promise a link.

A comparison first estimates the similarity from the registers, corrected for
those that agree by chance, and then counts the common shingles themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.frames import stored, table

REGISTERS, BANDS, BAND, MANTISSA_BITS = 256, 32, 6, 10
#: Estimates this far below the least similarity are over three standard errors off.
ESTIMATE_MARGIN = 0.075
#: Word hashes that a Python worker remembers, and shingles sketched at once.
WORDS_KEPT, SHINGLES_AT_ONCE = 1_000_000, 1 << 16
#: Sets that one task compares with a leader, and sketches that meet in one task.
COMPARED_AT_ONCE, MET_AT_ONCE = 500, 2_000

_random = np.random.default_rng(1)
_MASKS = _random.integers(0, 1 << 64, REGISTERS, np.uint64)
_FACTORS = _random.integers(0, 1 << 64, REGISTERS, np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


_words = WordHashes()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; of all words if they are fewer."""
    found = words_of(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, found), np.uint64, len(found))
    span = min(words, len(found))
    rolled = np.full(len(found) - span + 1, span, np.uint64)
    for i in range(span):
        rolled = _mixed(rolled + hashes[i : len(found) - span + 1 + i])
    return np.unique(rolled)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each non-empty set, one row per set."""
    out = np.empty((len(sets), REGISTERS), np.uint16)
    start = 0
    while start < len(sets):
        end, size = start + 1, len(sets[start])
        while end < len(sets) and size + len(sets[end]) <= SHINGLES_AT_ONCE:
            size += len(sets[end])
            end += 1
        joined = np.concatenate(sets[start:end])
        firsts = np.cumsum([0, *map(len, sets[start : end - 1])])
        for r in range(REGISTERS):
            least = np.minimum.reduceat((joined ^ _MASKS[r]) * _FACTORS[r], firsts) | np.uint64(1)
            # A float holds its leading zeros as exponent, then the next bits.
            bits = least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
            zeros = np.uint64(1023 + 64) - (bits >> np.uint64(MANTISSA_BITS))
            out[start:end, r] = (zeros << np.uint64(MANTISSA_BITS)) | (bits & np.uint64((1 << MANTISSA_BITS) - 1))
        start = end
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per band and row of ``registers``."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(registers), BANDS))
    for i in range(BAND):
        keys = _mixed(keys + registers[:, i * BANDS : (i + 1) * BANDS] + np.uint64(1))
    return keys.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> float:
    """Jaccard similarity from the share of equal registers, less those that
    agree by chance because they were shortened."""
    chance = 0.7213 / (1 << MANTISSA_BITS) * size_a * size_b / (size_a + size_b) ** 2
    return (np.count_nonzero(a == b) / REGISTERS - chance) / (1 - chance)


def _sketch_rows(batches: Iterator[pd.Series], words: int) -> Iterator[pd.DataFrame]:
    for texts in batches:
        for i in range(0, len(texts), 500):
            sets = [shingle_hashes(t, words) for t in texts.iloc[i : i + 500]]
            some = [s for s in sets if len(s)]
            registers = sketches(some)
            rows = iter(zip(registers, band_keys(registers)))
            made = []
            for s in sets:
                r, keys = next(rows) if len(s) else (None, None)
                name = hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                made.append((len(s), name, None if r is None else r.tobytes(), keys))
            yield pd.DataFrame(made, columns=["n_shingles", "node", "registers", "keys"])


def sketched(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, content, n_shingles, node, registers, keys) of each document.
    ``content`` is a digest of its text; ``node`` is one of its set, and null for
    texts without words."""

    @F.pandas_udf("n_shingles long, node binary, registers binary, keys array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from _sketch_rows(batches, words)

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.withColumn("s", sketch.asNondeterministic()("text")).select("id", _content("text").alias("content"), "s.*")


def _content(text: str) -> Column:
    return F.unhex(F.md5(text))


def _compared(batches: Iterator[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    lead = None
    for rows in batches:
        links = []
        for a, b, registers, text in zip(rows["a"], rows["b"], rows["registers"], rows["text"]):
            sketch = np.frombuffer(registers, np.uint16)
            if a == b:  # the leader itself comes first
                lead, lead_sketch, lead_set = a, sketch, _shingles(text, words)
                continue
            if np.count_nonzero(sketch == lead_sketch) < (percent / 100 - ESTIMATE_MARGIN) * REGISTERS:
                continue
            found = _shingles(text, words)
            if estimated_similarity(sketch, lead_sketch, len(found), len(lead_set)) < percent / 100 - ESTIMATE_MARGIN:
                continue
            common = len(found & lead_set)
            if 100 * common >= percent * (len(found) + len(lead_set) - common):
                links.append((lead, b))
        yield pd.DataFrame(links, columns=["a", "b"])


def _shingles(text: str, words: int) -> set[bytes]:
    found = words_of(text)
    return set(map(b" ".join, zip(*(found[i:] for i in range(words))))) if len(found) > words else {b" ".join(found)}


def confirmed(pairs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose full sets overlap enough.  ``sets`` has
    (node, registers, text).

    Pairs are compared by leader ``a``, whose set is built once; a leader of
    many pairs is sent to several tasks.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_AT_ONCE).cast("int").alias("parts"))
    members = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), "b")
    leaders = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("b"))
    rows = members.union(leaders).join(sets.withColumnRenamed("node", "b"), "b")
    dealt = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
    return dealt.select("a", "b", "registers", "text").mapInPandas(lambda batches: _compared(batches, words, percent), "a binary, b binary")


def led(met: DataFrame) -> DataFrame:
    """(a, b): the leader ``a`` that each set ``b`` of ``met`` (node, band, key, size)
    shares most keys with."""
    popular = met.groupBy("node").agg(F.sum("size").alias("popularity"))
    leaders = met.join(popular, "node").groupBy("key").agg(F.max(F.struct("popularity", "node"))["node"].alias("lead"))
    shared = met.join(leaders, "key").where("lead != node").groupBy("node", "lead").agg(F.count("*").alias("n"))
    return shared.groupBy("node").agg(F.max(F.struct("n", "lead"))["lead"].alias("a")).select("a", F.col("node").alias("b"))


def _promising(rows: pd.DataFrame, cutoff: float) -> Iterator[tuple[bytes, bytes]]:
    """Pairs of different groups whose registers agree often enough, the one of
    the smaller group first.  Rows share a band, and are of one block or of two
    that meet.  A pair counts in the first band that it shares."""
    band = rows["band"].iloc[0]
    group, block, node = pd.factorize(rows["root"])[0], rows["own"].to_numpy(), rows["node"].to_numpy()
    order = np.lexsort((group, np.bincount(group)[group]))
    group, block, node = group[order], block[order], node[order]
    registers = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(len(rows), REGISTERS)[order]
    several = block.min() != block.max()
    for i in range(len(rows) - 1):
        later = group[i + 1 :] != group[i]
        if several:
            later &= block[i + 1 :] != block[i]
        later = np.flatnonzero(later) + i + 1
        equal = registers[later] == registers[i]
        near = np.flatnonzero(np.count_nonzero(equal, axis=1) >= cutoff * REGISTERS)
        shared = equal[near, : BANDS * BAND].reshape(-1, BAND, BANDS).all(axis=1)
        for b in node[later[near[shared.argmax(axis=1) == band]]]:
            yield node[i], b


def _promising_of_keys(batches: Iterator[pd.DataFrame], cutoff: float) -> Iterator[pd.DataFrame]:
    """The same for rows sorted by the key and blocks that they meet in."""
    rest = None
    for rows in chain(batches, [None]):
        if rest is not None:
            rows = rest if rows is None else pd.concat([rest, rows], ignore_index=True)
        elif rows is None:
            return
        meeting = rows[["key", "low", "high"]].to_numpy()
        starts = [0, *(np.flatnonzero((meeting[1:] != meeting[:-1]).any(axis=1)) + 1).tolist()]
        if rows is rest:
            starts.append(len(rows))
        found = list(chain.from_iterable(_promising(rows.iloc[i:j], cutoff) for i, j in zip(starts, starts[1:]) if i < j))
        rest = rows.iloc[starts[-1] :]
        yield pd.DataFrame(found, columns=["a", "b"])


def between_groups(met: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a key but no group, as far as their registers
    allow a link.  ``groups`` is (node, root), without the roots.

    A key of many sets is dealt out in blocks, of which every two meet.
    """
    cutoff = percent / 100 - ESTIMATE_MARGIN
    rooted = met.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rows = rooted.join(mixed.select("key"), "key").join(sets.select("node", "registers"), "node")
    blocks = F.ceil(F.col("size") / MET_AT_ONCE).cast("int")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    meeting = {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    rows = rows.withColumns(meeting).select("key", "band", "low", "high", "own", "root", "node", "registers")
    dealt = rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return dealt.mapInPandas(lambda batches: _promising_of_keys(batches, cutoff), "a binary, b binary")


def _rooted(docs: DataFrame, rows: DataFrame, text_col: str, words: int, percent: int) -> DataFrame:
    """(node, root) of each set that is linked with another, without roots."""
    sets = stored(rows.where("node is not null").drop("id", "n_shingles").dropDuplicates(["node"]), "shingle-sets")
    entries = sets.select("node", F.posexplode("keys").alias("band", "key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = stored(entries.join(shared, "key"), "met")
    near = sets.join(met.select("node").distinct(), "node").select("node", "content", "registers")
    # One row per text before the join, however often it is repeated.
    texts = docs.select(_content(text_col).alias("content"), F.col(text_col).alias("text")).dropDuplicates(["content"])
    near = stored(near.join(texts, "content").drop("content"), "near-sets")
    links = stored(confirmed(stored(led(met), "led"), near, words, percent), "links")
    groups = connected_components(links)
    promising = stored(between_groups(met, groups, near, percent), "promising")
    more = stored(confirmed(promising, near, words, percent), "links")
    return connected_components(links.union(more)) if more.limit(1).count() else groups


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (distinct ones),
    ``component_id``, the smallest id in its group, and ``kept``, whether that
    is its own.

    Documents are linked at ``percent`` of common shingles or more.  Null and
    blank texts have no shingles and are linked with nothing.  Repeated rows
    each get their row.  Null ids are never the smallest.  Other columns are
    not read.
    """
    rows = stored(sketched(docs, id_col, text_col, words), "shingles")
    firsts = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("first"))
    rooted = firsts.join(_rooted(docs, rows, text_col, words, percent), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.select("node", "root").join(smallest, "root").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.join(named, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")
    )


def document_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share at least 85% of their five-word shingles?"""
    return near_duplicate_groups(table(spark, folder, "documents"), percent=85)
