"""Which tokens of one tokenizer stand for which tokens of another?

Every text is encoded twice, with a byte-level BPE vocabulary and with a
sentencepiece model.  Where a token of both ends at the same byte, a group of
corresponding tokens ends; the last tokens of a group are linked.  Links are
counted over all documents, which gives each pair of tokens its weight in a
translation table between the vocabularies.

Most tokens correspond one to one, so the lists of their ends are equal over
long stretches, apart from a shift of the index.  The alignment compares
stretches of doubling length at the current shift and jumps over equal ones.
Only where they differ does it go on token by token, until two ends meet again
and give the next shift.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.bpe import byte_characters
from starload.llm.frames import stored, table

#: How a byte-level vocabulary splits text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: Words whose pieces a Python worker remembers, and the longest of them.  When
#: they are too many, it starts anew and soon has the frequent ones again.
WORDS_KEPT, LONGEST_KEPT = 200_000, 64
#: Rows in a batch of results, which bounds a worker's memory.
ROWS_RETURNED = 200

_after_word = re.compile("(?<=[^ ]) ")


def byte_level_encoding(description: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder of a byte-level BPE tokenizer file, and each id's bytes.
    Special tokens are left out: their strings are ordinary text."""
    spec = json.loads(description)
    special = {t["content"] for t in spec["added_tokens"]}
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(map(byte_of.__getitem__, s)): i for s, i in spec["model"]["vocab"].items() if s not in special}
    spelt = [b""] * (max(ranks.values()) + 1)
    for s, i in ranks.items():
        spelt[i] = s
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), spelt


def common_ends(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (i, j, n) of equal values in two rising arrays: ``a[i + k]`` equals
    ``b[j + k]`` for k below n, and no other values are equal."""
    ends_a, ends_b, size = a.tolist(), b.tolist(), a.itemsize
    # Different tails, so that no stretch is equal beyond the ends.
    raw_a, raw_b = a.tobytes() + b"a" * size, b.tobytes() + b"b" * size
    n_a, n_b = len(ends_a), len(ends_b)
    runs, i, j = [], 0, 0
    while i < n_a and j < n_b:
        if ends_a[i] < ends_b[j]:
            i += 1
        elif ends_a[i] > ends_b[j]:
            j += 1
        else:
            at_a, at_b, step = (i + 1) * size, (j + 1) * size, size
            while raw_a[at_a : at_a + step] == raw_b[at_b : at_b + step]:
                at_a += step
                at_b += step
                step *= 2
            while step > size:
                step //= 2
                if raw_a[at_a : at_a + step] == raw_b[at_b : at_b + step]:
                    at_a += step
                    at_b += step
            n = at_a // size - i
            runs.append((i, j, n))
            i, j = i + n, j + n
    return runs


class Aligner(dict):
    """Both encoders, and the alignment of what they make of a text.

    Neither has tokens that go on over the space after a word, so words are
    encoded one by one.  As a dict, it holds the words it has met with their
    ids under both, as the bytes of 32-bit numbers, the second's raised by the
    size of the first vocabulary; or null if an encoder does not keep the word's
    own bytes.
    """

    def __init__(self, description: str, model: bytes):
        super().__init__()
        self.encoding, self.bytes_a = byte_level_encoding(description)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        names = [self.model.id_to_piece(i) for i in ids]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in zip(ids, names)]
        self.by_word = not any(SPACE in n.lstrip(SPACE) for n in names)
        self.lengths_a, self.lengths_b = (np.array([len(s) for s in spelt]) for spelt in (self.bytes_a, self.bytes_b))
        self.names = np.array([str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))], object)

    def __missing__(self, word: str) -> bytes | None:
        a = self.encoding.encode_ordinary(" " + word)
        b = self.model.encode(word) if word else [self.model.piece_to_id(SPACE)]  # the space after the last word
        spelt = (" " + word).encode()
        same = b"".join([self.bytes_a[i] for i in a]) == spelt == b"".join([self.bytes_b[i] for i in b])
        ids = array("i", [*a, *(len(self.bytes_a) + i for i in b)]).tobytes() if same else None
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = ids
        return ids

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray]:
        """(tokens of the first, tokens of the second, groups, links)."""
        words = [self[w] for w in (_after_word.split(text) if self.by_word else [text])] if text else [None]
        if None in words:
            return 0, 0, "", np.empty(0, np.int64)
        ids = np.frombuffer(b"".join(words), np.int32)
        second = ids >= len(self.bytes_a)
        a, b = ids[~second], ids[second] - len(self.bytes_a)
        runs = common_ends(self.lengths_a[a].cumsum(), self.lengths_b[b].cumsum())
        names_a, names_b = self.names[a].tolist(), self.names[b].tolist()
        groups, last_a, last_b = [], 0, 0
        for i, j, n in runs:
            groups.append(f"{','.join(names_a[last_a : i + 1])}|{','.join(names_b[last_b : j + 1])}")
            last_a, last_b = i + n, j + n
            groups += [f"{x}|{y}" for x, y in zip(names_a[i + 1 : last_a], names_b[j + 1 : last_b])]
        starts_a, starts_b, sizes = np.array(runs).T
        place = np.arange(len(groups)) - np.repeat(sizes.cumsum() - sizes, sizes)
        links = a[np.repeat(starts_a, sizes) + place].astype(np.int64) * len(self.bytes_b) + b[np.repeat(starts_b, sizes) + place]
        return len(a), len(b), ";".join(groups), links


_loaded: dict[int, Aligner] = {}


def _aligner(description: str, model: bytes) -> Aligner:
    """This worker's encoders, with the words they have met in earlier tasks."""
    key = hash((description, model))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Aligner(description, model)
    return _loaded[key]


def forget_words() -> None:
    """Free this worker's encoders and words, which later steps do not need."""
    _loaded.clear()


def aligned_column(spark: SparkSession, text: Column, description: str, model: bytes) -> Column:
    """struct<n_a, n_b, groups, links> of each whole text.

    ``groups`` lists corresponding token ids in order, as ``a1,a2|b1;a3|b2``.
    ``links`` has one number per group for its last two tokens: the first's id
    times the second vocabulary's size, plus the second's id.  Null and empty
    texts have no tokens, nor have texts that an encoder does not keep byte by
    byte, with a space in front.  The tokenizer files' contents (2 MB) are
    broadcast.
    """
    shared = spark.sparkContext.broadcast((description, model))

    @F.pandas_udf("n_a long, n_b long, groups string, links array<long>")
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*shared.value)
        for texts in batches:
            for i in range(0, len(texts), ROWS_RETURNED):
                rows = [aligner.align(t) for t in texts.iloc[i : i + ROWS_RETURNED]]
                yield pd.DataFrame(rows, columns=["n_a", "n_b", "groups", "links"])

    return align.asNondeterministic()(text)  # so that it runs once for all fields


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n): how often each pair of tokens is linked in all documents."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))


def link_weights(aligned: DataFrame, counts: pd.DataFrame, vocabulary_b: int) -> Column:
    """struct<n_best, count_sum> of each row's ``links``: how many are their
    second token's most frequent link, and the sum of their counts.

    Linked tokens end alike: one's bytes end with the other's.  So there are at
    most as many different links as both vocabularies have bytes, whatever
    the corpus; their counts are broadcast.
    """
    counts = counts.sort_values("link")
    best = counts["n"] == counts.groupby(counts["link"] % vocabulary_b)["n"].transform("max")
    shared = aligned.sparkSession.sparkContext.broadcast((counts["link"].to_numpy(), counts["n"].to_numpy(), best.to_numpy()))

    @F.pandas_udf("n_best long, count_sum long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget_words()
        links, n, best = shared.value
        for rows in batches:
            places = (np.searchsorted(links, row) for row in rows)
            yield pd.DataFrame([(best[i].sum(), n[i].sum()) for i in places], columns=["n_best", "count_sum"], dtype="int64")

    return weigh.asNondeterministic()("links")


def alignment_digests(docs: DataFrame, description: str, model: bytes) -> DataFrame:
    """Per document: tokens of both kinds, groups, links and their weights."""
    rows = docs.select("doc_id", aligned_column(docs.sparkSession, docs["text"], description, model).alias("t")).select("doc_id", "t.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(rows.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    size = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    n = F.size("links").cast("long")
    weighed = aligned.withColumn("w", link_weights(aligned, link_counts(aligned).toPandas(), size))
    return weighed.select("doc_id", "n_a", "n_b", n.alias("n_groups"), n.alias("n_links"), "w.n_best", "w.count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How do two tokenizers' tokens correspond in each document?"""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        description = f.read()
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return alignment_digests(table(spark, folder, "documents"), description, model)
