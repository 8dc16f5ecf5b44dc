"""Token counts under a unigram vocabulary, shared along a trie of words.

A word's tokens are its most probable split into vocabulary pieces, found by a
forward pass over its characters.  The pass only looks back, so words with a
common prefix share it: distinct words are taken in sorted order, which walks
their trie depth first, and each node's score is computed once.  Where a word
ends, its count is stored, and texts add up the counts of their words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import table

#: Marks the start of a word in the vocabulary.
START = "\N{LOWER ONE EIGHTH BLOCK}"
#: Counts that a Python worker remembers before it starts afresh, and the
#: length of the longest word worth remembering.
WORDS_KEPT, LONGEST_KEPT = 500_000, 64
#: Texts whose new words are learnt together.
TEXTS_AT_ONCE = 500


def piece_scores(model_file: str) -> dict[str, int]:
    """Log-probability of each piece in millionths, from its rank in the
    vocabulary by Zipf's law.  Whole numbers make ties exact."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {name: -round(1e6 * math.log((rank + 2) * math.log(len(names) + 2))) for rank, name in enumerate(names)}


class WordCounts(dict):
    """Tokens per word, filled for many words at once."""

    def __init__(self, scores: dict[str, int]):
        super().__init__()
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        # A character outside the vocabulary falls back to its bytes.
        self.byte_score = min(scores.values(), default=0) - 1_000_000

    def learn(self, words: list[str]) -> None:
        """Store the count of each word; among equally probable splits the
        one with the fewest tokens counts."""
        scores, longest = self.scores.get, self.longest
        path, best = START, [(0, 0)]
        best.append(self._step(path, 1, best, scores, longest))
        for word in sorted(words):
            spelt = START + word
            shared = len(commonprefix([path, spelt]))
            del best[shared + 1 :]
            for end in range(shared + 1, len(spelt) + 1):
                best.append(self._step(spelt, end, best, scores, longest))
            path = spelt
            self[word] = -best[-1][1]

    def _step(self, text, end, best, scores, longest):
        """(score, minus tokens) of the best split of the first ``end``
        characters, from those of shorter prefixes."""
        size = len(text[end - 1].encode())
        score, tokens = best[end - 1]
        top = (score + size * self.byte_score, tokens - size)
        for start in range(max(0, end - longest), end):
            if (piece := scores(text[start:end])) is not None:
                score, tokens = best[start]
                if (score + piece, tokens - 1) > top:
                    top = (score + piece, tokens - 1)
        return top

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text."""
        split = [(t or "").split() for t in texts]
        new = {w for words in split for w in words if w not in self}
        if len(self) + len(new) > WORDS_KEPT:
            self.clear()
            new = {w for words in split for w in words}
        self.learn(list(new))
        out = [sum(map(self.__getitem__, words)) for words in split]
        for w in new:
            if len(w) > LONGEST_KEPT:
                del self[w]
        return out


_counts: dict[int, WordCounts] = {}


def _of_worker(key: int, scores: dict[str, int]) -> WordCounts:
    """This worker's counts, with the words it has met in earlier tasks."""
    if key not in _counts:
        _counts.clear()
        _counts[key] = WordCounts(scores)
    return _counts[key]


def token_count_column(spark: SparkSession, text: Column, scores: dict[str, int]) -> Column:
    """Tokens of each whole text; zero for null and blank ones."""
    shared = spark.sparkContext.broadcast((hash(frozenset(scores.items())), scores))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _of_worker(*shared.value)
        for texts in batches:
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                yield pd.Series(counts.count(list(texts.iloc[i : i + TEXTS_AT_ONCE])), dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """How many tokens does each document have?"""
    docs = table(spark, folder, "documents")
    scores = piece_scores(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", token_count_column(spark, docs["text"], scores).alias("n_tokens"))
