import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starload.llm import fill_in_middle
from tests.llm.rows import ODD_TEXTS, documents, sentences

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(ends) - 1
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[: ends[a]], text[ends[a] : ends[b]], text[ends[b] :]
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_documents(spark):
    pick = random.Random(7)
    spaced = ["".join(pick.choices("ab \n\t<é😀", k=pick.randrange(900))) for _ in range(150)]
    long = " ".join(sentences(3, 400)) + " \n"
    texts = [*ODD_TEXTS, *spaced, *sentences(1, 30), "has <P> inside", "a <S", "M> b", long, long, "y" * 70_000 + " z"]
    return documents(spark, texts * 2)


def test_equals_plain_version_and_restores_texts(spark):
    docs = odd_documents(spark).withColumn("fim", F.lit("taken")).withColumn("cut", F.lit("taken"))
    out = fill_in_middle.with_middle_last(docs)
    back = fill_in_middle.original_text(F.col("fim_.output"), F.col("fim_.form"))
    forms = set()
    for r in out.withColumn("back", back).collect():
        assert tuple(r["fim_"]) == expected(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")
        assert (r["fim"], r["cut"]) == ("taken", "taken")
        forms.add(r["fim_"]["form"])
    assert forms == {"plain", "psm", "spm"}


def test_registered_job_on_stored_documents(spark, tmp_path):
    docs = odd_documents(spark)
    docs.union(docs.limit(3)).write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = fill_in_middle.document_fill_in_middle(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        *fields, output = expected(r["doc_id"], texts[r["doc_id"]])
        assert [r["n"], r["form"], r["prefix_chars"], r["middle_chars"]] == fields
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def test_empty_table(spark):
    assert fill_in_middle.with_middle_last(documents(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "a" * 100_000, "ab " * 50_000, " ".join(sentences(5, 300))])
def test_chunks_cover_the_text(text):
    ends = list(fill_in_middle.chunk_ends(text))
    assert ends == sorted(set(ends)) and (ends[-1:] or [0]) == [len(text)]
    assert all(b - a <= fill_in_middle.LONGEST for a, b in zip([0, *ends], ends))


def test_shared_passage_gives_shared_chunks():
    passage = " ".join(sentences(9, 200))
    known = fill_in_middle.WordEnds()
    known.cuts("one start " + passage, [])
    before = len(known)
    known.cuts("another, longer start of it " + passage, [])
    assert len(known) - before < before / 5
