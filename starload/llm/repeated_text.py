"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if some string of 200 bytes around it also starts elsewhere, in
another document or the same one.  The strings are suffixes cut at 200 bytes;
sorting them brings equal ones together.  Sorting all suffixes of a corpus
would move each byte many times, so only those that can matter are sorted:

1. Every 200-byte string has a signature, the smallest hash of the strings of
   100 bytes in it.  Equal strings have equal signatures, and neighbouring
   strings mostly share theirs, which makes runs of about fifty strings.
2. Signatures that occur once cannot repeat.  Runs that occur as a whole more
   than once repeat in full.  Both are settled by counting hashes.
3. What is left are the edges of repeated passages: runs that share a
   signature with different ones.  Their suffixes are sorted, compared by
   polynomial prefix hashes, and equal neighbours are verified byte by byte.

Which signatures the later passes over the texts look at is told to them by a
bit table of fixed size.  It may let others through, which costs time and
changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import stored, table

LENGTH, GRAM = 200, 100
#: Strings of a text that are hashed at once, which bounds memory.
BLOCK = 1 << 19
#: Bits of the table of signatures, and runs of one signature sorted together.
TABLE_BITS, RUNS_SORTED = 1 << 27, 4_096
BASE = 0x9E3779B97F4A7C15


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and powers of the base and its inverse
    modulo 2**64, from the zeroth on."""
    n = BLOCK + 2 * LENGTH
    values = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
    powers = [np.cumprod(np.array([1] + [b] * n, np.uint64)) for b in (BASE, pow(BASE, -1, 2**64))]
    return values, *powers


class PrefixHashes:
    """Polynomial prefix hashes of some bytes; any substring's hash follows
    from two of them."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def all_of(self, length: int) -> np.ndarray:
        """Hash of every substring of one length."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.inverse[:n]


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    n = len(x) - width + 1
    rows = np.concatenate([x, np.full(-len(x) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def runs(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Signature, hash, start and number of strings of each run in a text."""
    whole = np.frombuffer(data, np.uint8)
    for block in range(0, len(whole) - LENGTH + 1, BLOCK):
        hashes = PrefixHashes(whole[block : block + BLOCK + LENGTH - 1])
        grams = hashes.all_of(GRAM)
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        signs = _smallest(grams, LENGTH - GRAM + 1)
        # A run also ends where the string of its signature is left behind: the
        # next one with that hash stands elsewhere.
        left = (signs[1:] != signs[:-1]) | (grams[: len(signs) - 1] == signs[:-1])
        first = np.flatnonzero(np.concatenate([[True], left]))
        after = np.concatenate([first[1:], [len(signs)]])
        yield signs[first].view(np.int64), hashes.of(first, after + LENGTH - 1).view(np.int64), first + block, after - first


def _scan(docs: DataFrame, schema: str, wanted: np.ndarray | None = None) -> DataFrame:
    """The runs of each text, or those whose signature is in the bit table
    ``wanted``, with the columns that ``schema`` asks for."""
    shared = None if wanted is None else docs.sparkSession.sparkContext.broadcast(wanted)
    columns = [c.split()[0] for c in schema.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in (batch.iloc[i : i + 200] for batch in batches for i in range(0, len(batch), 200)):
            texts = [(t or "").encode() for t in some["text"]]
            parts = [(np.full(len(part[0]), i), *part) for i, t in enumerate(texts) for part in runs(t)]
            if not parts:
                continue
            doc, sign, run, at, size = map(np.concatenate, zip(*parts))
            if shared is not None:
                bit = sign & (TABLE_BITS - 1)
                near = (shared.value[bit >> 3] >> (bit & 7)) & 1 > 0
                doc, sign, run, at, size = (x[near] for x in (doc, sign, run, at, size))
            rows = {"id": some["id"].to_numpy()[doc], "content": some["content"].to_numpy()[doc], "sign": sign, "run": run, "at": at, "size": size}
            if "piece" in columns:
                rows["piece"] = [texts[d][s : s + n + LENGTH - 1] for d, s, n in zip(doc, at, size)]
            if len(doc):
                yield pd.DataFrame(rows)[columns]

    return docs.mapInPandas(scan, schema)


def _bit_table(signs: DataFrame) -> np.ndarray:
    """Which of TABLE_BITS bits some ``sign`` falls on; as many bytes however
    many signatures there are."""
    spot = F.col("sign").bitwiseAND(F.lit(TABLE_BITS - 1)) + 1
    parts = signs.groupBy(F.bitmap_bucket_number(spot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    bits = np.zeros(TABLE_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        piece = np.frombuffer(row["bits"], np.uint8)
        bits[(row["part"] - 1) * len(piece) :][: len(piece)] = piece
    return bits


def repeated_strings(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, which of its 200-byte strings also start elsewhere in
    ``texts``.  Suffixes are sorted by the hash of their first 200 bytes, and
    a neighbour counts when its bytes are equal too."""
    sizes = [max(0, len(t) - LENGTH + 1) for t in texts]
    keys = np.concatenate([PrefixHashes(np.frombuffer(t, np.uint8)).all_of(LENGTH) for t in texts if len(t) >= LENGTH] or [np.empty(0, np.uint64)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0] + [len(t) for t in texts[:-1]])
    starts = np.concatenate([np.arange(n) + o for n, o in zip(sizes, offsets)]).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    repeated = np.zeros(len(keys), bool)
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    view = np.lib.stride_tricks.sliding_window_view(data, LENGTH) if len(data) >= LENGTH else None
    for i in range(0, len(same), 20_000):
        a, b = order[same[i : i + 20_000]], order[same[i : i + 20_000] + 1]
        equal = (view[starts[a]] == view[starts[b]]).all(axis=1)
        repeated[a[equal]] = repeated[b[equal]] = True
    return np.split(repeated, np.cumsum(sizes)[:-1])


def _dealt(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a ``slice``: signatures with many different runs are
    split by the hash of each string, so that no task gets all of them."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [
                [0] if n == 1 else np.unique(PrefixHashes(np.frombuffer(t, np.uint8)).all_of(LENGTH) % np.uint64(n)).astype(int).tolist()
                for t, n in zip(batch["piece"], batch["slices"])
            ]
            yield batch.assign(slice=parts).explode("slice").astype({"slice": "int64"})

    return pieces.mapInPandas(deal, "part long, n long, slices long, id string, content long, at long, piece binary, slice long")


def _edges(pieces: DataFrame) -> DataFrame:
    """(id, content, start, end) of bytes in runs that repeat in part."""

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for i, repeated in enumerate(repeated_strings(list(rows["piece"]))):
            if rows["n"].iloc[i] == 1 and repeated.any():
                change = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]])))
                one = rows.iloc[i]
                found.append(pd.DataFrame({"id": one["id"], "content": one["content"], "start": change[::2] + one["at"], "end": change[1::2] + one["at"] + LENGTH - 1}))
        return pd.concat(found) if found else pd.DataFrame()

    return _dealt(pieces).groupBy("part", "slice").applyInPandas(sort, "id string, content long, start long, end long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, content, start, end): byte ranges to remove from the texts of
    ``docs`` (id, content, text).  Ranges may overlap."""
    often = _bit_table(_scan(docs, "sign long").groupBy("sign").count().where("count > 1"))
    seen = stored(_scan(docs, "id string, content long, sign long, run long, at long, size long", often), "runs")
    counts = stored(seen.groupBy("sign", "run").agg(F.count("*").alias("n")), "run-counts")
    whole = seen.join(counts.where("n > 1"), ["sign", "run"], "left_semi").select(
        "id", "content", F.col("at").alias("start"), (F.col("at") + F.col("size") + LENGTH - 1).alias("end")
    )
    mixed = counts.groupBy("sign").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    mixed = stored(mixed.select("sign", "kinds", F.ceil(F.col("kinds") / RUNS_SORTED).alias("slices")), "signatures")
    # Signatures are sorted together in parts of equal size, large ones alone.
    parts = 1 + (mixed.agg(F.sum("kinds")).first()[0] or 0) // RUNS_SORTED
    part = F.when(F.col("slices") == 1, F.pmod("sign", F.lit(parts))).otherwise(F.col("sign")).alias("part")
    pieces = _scan(docs, "id string, content long, sign long, run long, at long, piece binary", _bit_table(mixed))
    one_each = pieces.groupBy("sign", "run").agg(F.first(F.struct("id", "content", "at", "piece")).alias("p"))
    known = one_each.join(mixed, "sign").join(counts, ["sign", "run"]).select(part, "n", "slices", "p.*")
    return whole.unionByName(_edges(known))


def _without(text: Column, spans: Column) -> Column:
    """struct<kept, n_bytes, n_removed, n_spans> of each text's bytes."""

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, removed in batches:
            for i in range(0, len(texts), 200):
                rows = []
                for text, ranges in zip(texts.iloc[i : i + 200], removed.iloc[i : i + 200]):
                    data, kept, at, spans = (text or "").encode(), [], 0, 0
                    ranges = [] if ranges is None else np.reshape(ranges, (-1, 2))
                    end = -1
                    for start, stop in sorted(map(tuple, ranges)):
                        if start > end:
                            spans += 1
                            kept.append(data[at:start])
                        at = end = max(end, stop)
                    kept.append(data[at:])
                    rest = b"".join(kept)
                    rows.append((rest, len(data), len(data) - len(rest), spans))
                yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return cut(text, spans)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``kept`` (the bytes that stay),
    ``n_bytes``, ``n_removed`` and ``n_spans``, the removed stretches.

    Null texts are empty, texts under 200 bytes stay whole, and a repeated
    row is a copy like any other.  Cuts may fall inside a character.
    """
    text = docs[text_col]
    keyed = docs.select(docs[id_col], docs[id_col].cast("string").alias("id"), F.xxhash64(text).alias("content"), text.alias("text"))
    spans = repeated_spans(keyed.select("id", "content", "text"))
    ranges = spans.groupBy("id", "content").agg(F.flatten(F.collect_set(F.array("start", "end"))).alias("ranges")).alias("r")
    found = keyed.alias("k").join(ranges, F.expr("k.id <=> r.id and k.content = r.content"), "left")
    cut = found.select(F.col(f"k.{id_col}"), _without(F.col("k.text"), F.col("r.ranges")).alias("cut"))
    return cut.select(id_col, "cut.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings that occur elsewhere?"""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
