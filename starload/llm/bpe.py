"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

The file is a JSON description of a BPE model with word ends, as the public
``tokenizers`` library reads it: normalised text (NFC, one space for white
space, lower case), split by a pattern, bytes spelt as printable characters.
Only the vocabulary, merges, pattern and special tokens are taken from it.

A word is a doubly linked list of symbols.  All neighbouring pairs that have a
merge wait in a priority queue by merge rank, then position; an entry whose
symbols have changed since is stale and skipped when it comes up.  Each merge
costs one queue operation, so a word of n symbols takes n log n steps.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import spare_name, table

#: Encoded pieces of text that a Python worker remembers before it starts
#: afresh, and the length of the longest one worth remembering.
PIECES_KEPT, LONGEST_KEPT = 300_000, 64
#: Rows in a batch of results, which bounds a worker's memory.
ROWS_RETURNED = 200


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where Latin-1
    has a visible one, else the next free character from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class WordEndBpe(dict):
    """Encoder and decoder for one tokenizer file's content.

    As a dict it holds the ids of the pieces of text it has met.
    """

    def __init__(self, description: str):
        super().__init__()
        spec = json.loads(description)
        model = spec["model"]
        vocab = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*vocab.items(), *self.special.items()]}
        shown = byte_characters()
        self.inner = [vocab[c] for c in shown]
        self.last = [vocab[c + end] for c in shown]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [vocab[a + b] for a, b in model["merges"]]
        splits = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(splits["pattern"]["Regex"])
        names = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile(f"({'|'.join(map(regex.escape, names))})" if names else r"(?!)()")

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one pre-split word, by merges in order of rank."""
        data = word.encode()
        inner = self.inner
        symbols = [inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        n = len(symbols)
        rank_of, merged = self.ranks.get, self.merged
        queue = [r << 32 | i for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank_of(pair)) is not None]
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            entry = heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = after[i]
            if j >= n or rank_of((symbols[i], symbols[j])) != rank:
                continue  # stale: one of the two has been merged meanwhile
            new = symbols[i] = merged[rank]
            symbols[j] = None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank_of((new, symbols[k]))) is not None:
                    heappush(queue, r << 32 | i)
            h = before[i]
            if h >= 0 and (r := rank_of((symbols[h], new))) is not None:
                heappush(queue, r << 32 | h)
        return tuple([s for s in symbols if s is not None])

    def __missing__(self, piece: str) -> tuple[int, ...]:
        """Ids of normalised text between two spaces, remembered for its next
        occurrence; so are those of the words in it."""
        words = self.words.findall(piece)
        if words == [piece]:
            ids = self.encode_word(piece)
        else:
            ids = tuple(chain.from_iterable(map(self.__getitem__, words)))
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= PIECES_KEPT:
                self.clear()
            self[piece] = ids
        return ids

    def _encode_plain(self, text: str) -> Iterator[tuple[int, ...]]:
        # Lower-casing is by character: a capital sigma has one small form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return map(self.__getitem__, text.replace("\n", " ").split(" "))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for null."""
        parts = self.specials.split(text or "")
        runs = ([(self.special[p],)] if i % 2 else self._encode_plain(p) for i, p in enumerate(parts))
        return np.array(list(chain.from_iterable(chain.from_iterable(runs))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The ids' vocabulary strings in order, a space between two."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


_loaded: dict[int, WordEndBpe] = {}


def _codec(description: str) -> WordEndBpe:
    """This worker's codec, with the words it has met in earlier tasks."""
    key = hash(description)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordEndBpe(description)
    return _loaded[key]


def default_tokenizer() -> str:
    """The word-end BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenizer_description(path: str) -> str:
    """Content of a tokenizer file on the machine that plans the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_column(spark: SparkSession, text: Column, description: str) -> Column:
    """struct<ids array<int>, decoded string> of each whole text: its ids, and
    what they decode to.  The description (a few MB, whatever the input) is
    broadcast, so that executors need no file."""
    shared = spark.sparkContext.broadcast(description)

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared.value)
        for texts in batches:
            for i in range(0, len(texts), ROWS_RETURNED):
                ids = [codec.encode(t) for t in texts.iloc[i : i + ROWS_RETURNED]]
                yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(x) for x in ids]})

    return encode.asNondeterministic()(text)  # so that it runs once for both fields


def encoded(docs: DataFrame, description: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``ids`` and ``decoded`` (underscores are
    added to a name that is taken).  Null and blank texts have no ids."""
    ids, decoded, both = spare_name(docs, "ids"), spare_name(docs, "decoded"), spare_name(docs, "tokens")
    tokens = encode_column(docs.sparkSession, docs[text_col], description)
    return docs.withColumn(both, tokens).withColumns({ids: F.col(both)["ids"], decoded: F.col(both)["decoded"]}).drop(both)


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for each document."""
    description = tokenizer_description(tokenizer_file or default_tokenizer())
    return encoded(docs.select("doc_id", "text"), description).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How does each document encode, and what does it decode to?"""
    return token_digests(table(spark, folder, "documents"))
