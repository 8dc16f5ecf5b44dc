"""Fill-in-the-middle training texts.

A share of the documents is cut into prefix, middle and suffix and written with
the middle last, so that a model learns to complete text between two others.
Cuts fall between words, at places that a hash of the document's id picks.

Finding the n-th word takes the number of words before it.  A rolling hash
cuts each text into chunks by content, so that passages which many documents
share give the same chunks.  A worker remembers, for the chunks it has met,
where words end inside them and what their edges look like; the chunk's text is
the key, so that only equal text is taken for known.  Adding up the counts of
the chunks gives the number of words and leads to the chunk of each cut.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import spare_name, table

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where the hash of the 16 characters before is below its
#: 512th part, but not before or after these lengths.
SHORTEST, LONGEST = 64, 8_192
#: Characters hashed at once, and characters of chunks that a worker remembers.
BLOCK, CHARS_KEPT = 1 << 20, 1 << 25

_WORD_END = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")
_SPACE = frozenset("\x20\x09\x0a\x0b\x0c\x0d")


def chunk_ends(text: str) -> Iterator[int]:
    """Ends of the content-defined chunks of ``text``, its own end included."""
    last = 0
    for start in range(0, len(text), BLOCK):
        before = min(start, 15)
        codes = np.frombuffer(text[start - before : start + BLOCK].encode("utf-32-le"), np.uint32)
        rolled = codes * np.uint32(0x9E3779B1)
        for span in (1, 2, 4, 8):
            rolled[span:] = rolled[span:] + (rolled[:-span] << np.uint32(span))
        for end in (np.flatnonzero(rolled[before:] >> np.uint32(23) == 0) + (start + 1)).tolist():
            if end - last >= SHORTEST:
                while end - last > LONGEST:
                    last += LONGEST
                    yield last
                last = end
                yield end
    while last < len(text):
        last = min(len(text), last + LONGEST)
        yield last


class WordEnds(dict):
    """(ends of words that white space follows, starts with white space, ends
    with a word) of each chunk, remembered by its text."""

    chars = 0

    def __missing__(self, chunk: str) -> tuple[array, bool, bool]:
        if self.chars > CHARS_KEPT:
            self.clear()
            self.chars = 0
        ends = array("H", [m.end() for m in _WORD_END.finditer(chunk)])
        self.chars += len(chunk)
        self[chunk] = found = (ends, chunk[0] in _SPACE, chunk[-1] not in _SPACE)
        return found

    def cuts(self, text: str, picks: list[int]) -> tuple[int, list[int]]:
        """The number of words n, white space at the end counting as one, and
        for each pick the place where its word modulo n + 1 ends."""
        if not text:
            return 0, [0] * len(picks)
        starts, totals, parts, total, start, in_word = [], [], [], 0, 0, False
        for end in chunk_ends(text):
            ends, spaced, open_end = self[text[start:end]]
            between = in_word and spaced  # a word ends where the chunks meet
            total += between + len(ends)
            starts.append(start)
            totals.append(total)
            parts.append((ends, between))
            start, in_word = end, open_end

        def place(k: int) -> int:
            if k in (0, total + 1):
                return len(text) if k else 0
            i = bisect_left(totals, k)
            ends, between = parts[i]
            k -= (totals[i - 1] if i else 0) + between
            return starts[i] + (ends[k - 1] if k else 0)

        return total + 1, [place(p % (total + 2)) for p in picks]


_known = WordEnds()


def _cut_places(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, a, b in batches:
        rows = []
        for text, *picks in zip(texts, a, b):
            n, places = _known.cuts(text or "", picks)
            rows.append((n, min(places), max(places)))
        yield pd.DataFrame(rows, columns=["units", "first", "second"], dtype="int64")


def cut_places(text: Column, first: Column, second: Column) -> Column:
    """struct<units, first, second>: the words of each text, and the places of
    its two cuts in order."""

    @F.pandas_udf("units long, first long, second long")
    def of(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        yield from _cut_places(batches)  # of the module, so that a worker keeps what it knows

    return of.asNondeterministic()(text, first, second)  # so that it runs once for all fields


def with_middle_last(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, cut_percent: int = 50, suffix_first_percent: int = 80
) -> DataFrame:
    """``docs`` with the struct column ``fim`` (underscores are added to a name
    that is taken): ``units`` (words), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain`` for texts left as they are: empty ones, those that
    hold a marker themselves, and all but about ``cut_percent`` of the rest.
    Null texts count as empty.  The id and the seed alone decide, so repeated
    rows are cut alike; a null id counts as an empty one.
    """
    taken, cut, text = spare_name(docs, "fim"), spare_name(docs, "cut"), F.coalesce(docs[text_col], F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))), 256)
    first, second, whether, order = (F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (whether % 100 >= cut_percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut_docs = docs.withColumn(cut, cut_places(text, first, second))
    a, b = F.col(cut)["first"], F.col(cut)["second"]
    prefix, middle, suffix = F.substring(text, F.lit(1), a), F.substring(text, a + 1, b - a), F.substring(text, b + 1, F.length(text))
    output = (
        F.when(form == "plain", text)
        .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    )
    fields = F.struct(
        F.col(cut)["units"].alias("units"),
        form.alias("form"),
        F.when(form != "plain", a).alias("prefix_chars"),
        F.when(form != "plain", b - a).alias("middle_chars"),
        output.alias("output"),
    )
    return cut_docs.withColumn(taken, fields).drop(cut)


def original_text(output: Column, form: Column) -> Column:
    """The text that was written as ``output`` in ``form``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How is each document written for fill-in-the-middle training?"""
    out = with_middle_last(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    return out.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
