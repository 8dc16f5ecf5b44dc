import random

import numpy as np
from pyspark.sql import functions as F

from starload.llm import minhash
from tests.llm.rows import ODD_TEXTS, documents, sentences


def shingle_set(text, words=5):
    found = [w.decode() for w in (text or "").encode().lower().split()]
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def expected(rows, percent):
    """{id: (shingles, smallest id of its group)} by comparing all pairs."""
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def edited(text, changes, pick):
    words = text.split(" ")
    for i in pick.sample(range(len(words)), changes):
        words[i] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def families(seed=5):
    pick = random.Random(seed)
    for base in sentences(seed, 6, words=150):
        yield base
        for _ in range(40):
            yield edited(base, pick.randrange(1, 6), pick)


def check(spark, texts, percent):
    docs = documents(spark, texts).withColumns({c: F.lit("taken") for c in ("node", "key", "content", "id")})
    out = minhash.near_duplicate_groups(docs.repartition(5), percent=percent).collect()
    want = expected(enumerate(texts), percent)
    assert len(out) == len(texts)
    for r in out:
        assert (r["n_shingles"], r["component_id"]) == want[r["doc_id"]]
        assert r["kept"] == (r["doc_id"] == r["component_id"])


def test_groups_equal_all_pairs_comparison(spark):
    short = ["a b c", "A b  c", "a b c d e", "a b c d f", "one two three four five six seven eight nine ten"]
    texts = [*families(), *ODD_TEXTS, *short, *ODD_TEXTS, *sentences(8, 30)]
    random.Random(1).shuffle(texts)
    check(spark, texts, 85)


def test_blocks_of_a_crowded_key_all_meet(spark, monkeypatch):
    monkeypatch.setattr(minhash, "MET_AT_ONCE", 7)
    monkeypatch.setattr(minhash, "COMPARED_AT_ONCE", 5)
    check(spark, list(families(11)), 80)


def test_null_and_repeated_ids(spark):
    text = " ".join(sentences(2, 1))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (3, "other text"), (None, None)], "doc_id long, text string")
    out = sorted(map(tuple, minhash.near_duplicate_groups(docs).collect()), key=str)
    n = len(shingle_set(text))
    assert out == sorted([(None, n, 7, False), (7, n, 7, True), (7, n, 7, True), (3, 1, 3, True), (None, 0, None, False)], key=str)


def test_empty_table(spark):
    assert minhash.near_duplicate_groups(documents(spark, ["a"]).limit(0)).count() == 0


def test_estimate_is_close():
    a, b = np.arange(1, 10_001, dtype=np.uint64), np.arange(501, 10_501, dtype=np.uint64)
    a, b = minhash._mixed(a), minhash._mixed(b)
    registers = minhash.sketches([np.sort(a), np.sort(b)])
    assert abs(minhash.estimated_similarity(*registers, len(a), len(b)) - 9_500 / 10_500) < 0.1
