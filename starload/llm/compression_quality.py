"""Document quality from how well good and bad text compress a document.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A document is cut into blocks, each block is compressed with either
dictionary, and the difference of the two total sizes per byte of text says
which kind of text it resembles.  Logistic calibration on labelled documents
that the dictionaries have not seen turns the difference into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import spare_name, table

#: Labelled documents to fit on, each with its whole text.
SAMPLE_ROWS = 8_000
DICTIONARY_BYTES, BLOCK_BYTES, LEVEL = 112_640, 2_048, 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of either kind of text, and the calibration's line.
    Without dictionaries every text gets ``prior``."""

    good: bytes
    bad: bytes
    slope: float
    offset: float
    prior: float

    def scorer(self):
        """Scores texts; holds the digested dictionaries of one process."""
        if not self.good:
            return lambda text: self.prior
        lean = _leaning(self.good, self.bad)
        return lambda text: float(1 / (1 + np.exp(-np.clip(self.slope * lean(text) + self.offset, -30, 30))))


def _leaning(good: bytes, bad: bytes):
    def compressor(data: bytes):
        prepared = zstandard.ZstdCompressionDict(data)
        prepared.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=prepared, write_content_size=False, write_dict_id=False).compress

    by_good, by_bad = compressor(good), compressor(bad)

    def lean(text: str | None) -> float:
        """Bytes that the good dictionary saves over the bad one, per byte."""
        data = (text or "").encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        return sum(len(by_bad(b)) - len(by_good(b)) for b in blocks) / max(1, len(data))

    return lean


def _dictionary(texts: list[str], shared: Counter) -> bytes:
    """A dictionary of the lines that only one text has: what many documents
    repeat says nothing about the quality of either."""
    own = ("\n".join(line for line in t.split("\n") if shared[line] < 2).encode() for t in texts)
    pieces = [t[i : i + BLOCK_BYTES // 2] for t in own for i in range(0, len(t), BLOCK_BYTES // 2)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _calibrated(leanings: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly ridged logistic fit, by Newton steps."""
    scale = max(float(np.std(leanings)), 1e-9)
    x = np.column_stack([leanings / scale, np.ones(len(leanings))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (good - p) - 1e-2 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(w[0] / scale), float(w[1])


def fit(texts: list[str], good: list[int]) -> QualityModel:
    """A model from labelled texts (1 good, 0 bad): three quarters build the
    dictionaries, every fourth text of either label calibrates."""
    kinds: dict[int, list[str]] = {1: [], 0: []}
    for text, label in zip(texts, good):
        kinds[label].append(text)
    prior = (len(kinds[1]) + 1) / (len(texts) + 2)
    if min(map(len, kinds.values())) < 2:
        return QualityModel(b"", b"", 0.0, 0.0, prior)
    build = {k: [t for i, t in enumerate(v) if i % 4 or len(v) < 8] for k, v in kinds.items()}
    shared = Counter(line for v in build.values() for t in v for line in set(t.split("\n")))
    dictionaries = {k: _dictionary(v, shared) for k, v in build.items()}
    if not all(dictionaries.values()):
        return QualityModel(b"", b"", 0.0, 0.0, prior)
    lean = _leaning(dictionaries[1], dictionaries[0])
    held = [(lean(t), k) for k, v in kinds.items() for t in (v[::4] if len(v) >= 8 else v)]
    slope, offset = _calibrated(np.array([x for x, _ in held]), np.array([k for _, k in held]))
    return QualityModel(dictionaries[1], dictionaries[0], slope, offset, prior)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learnt from: one in four."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fit_on_tables(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of the id
    among those that are not held out.  Null labels are left out."""
    usable = labels.where(F.col("quality").isin(0, 1) & ~F.coalesce(held_out(F.col("doc_id")), F.lit(True)))
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "quality", "text"])
    return fit([t or "" for t in sample["text"]], [int(q) for q in sample["quality"]])


def score_column(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Probability that each whole text is good, null and blank ones included."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = shared.value.scorer()
        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose score is under ``least``."""
    score = spare_name(docs, "score")
    scored = docs.withColumn(score, score_column(docs.sparkSession, docs["text"], fit_on_tables(docs, labels)))
    return scored.where(F.col(score) >= least).drop(score)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document to be good text?"""
    docs = table(spark, folder, "documents")
    model = fit_on_tables(docs, table(spark, folder, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(spark, docs["text"], model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
