"""From raw documents to token ids: the text operators in production order.

Each stage works on all documents that the one before it kept.  Its result is
written as Parquet and read again, so that a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import bpe, compression_quality, mixing, personal_data, simhash
from starload.llm.frames import stored, table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that compress like bad text."""
    return compression_quality.keep_good(docs, table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew."""
    clean = personal_data.redacted(docs, personal_data.learn_patterns(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of words."""
    return mixing.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text and what they decode to."""
    return bpe.encoded(docs, bpe.tokenizer_description(bpe.default_tokenizer()))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
