import hashlib
import os
import random
import sys
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starload.llm import token_alignment
from starload.llm.bpe import byte_characters
from tests.llm.rows import ODD_TEXTS, documents, sentences

TEXTS = [
    *ODD_TEXTS,
    *sentences(4, 20),
    "  two  spaces and an end ", " ", "   ", "tab\tand\nline\r\n", "under\N{LOWER ONE EIGHTH BLOCK}score", "<|endoftext|> <s> <0x41> <unk>",
    "naïve Ünïcode 漢字かな 🙂🙂 é", "don't we'll 123,456.78 x=y+z;", " ".join(sentences(6, 250)), "ab" * 9_000,
]


def expected(texts):
    """Each text's result by the tokenizers' own libraries and sets of ends."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = {c: b for b, c in enumerate(byte_characters())}

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    def ends(parts):
        return np.cumsum([len(p) for p in parts]).tolist()

    rows = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a, bytes_b = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            rows.append((0, 0, "", []))
            continue
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i2, j2 = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(f"{','.join(map(str, a[i:i2]))}|{','.join(map(str, b[j:j2]))}")
            links.append((a[i2 - 1], b[j2 - 1]))
            i, j = i2, j2
        rows.append((len(a), len(b), ";".join(groups), links))
    counts = Counter(link for *_, links in rows for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (
            n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for n_a, n_b, groups, links in rows
    ]


def test_job_equals_the_tokenizers_own_libraries(spark, tmp_path):
    texts = TEXTS * 2
    documents(spark, texts).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(map(tuple, token_alignment.document_alignments(spark, str(tmp_path)).collect()))
    assert [r[1:] for r in rows] == expected(texts)


def test_empty_table(spark, tmp_path):
    documents(spark, ["a"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.document_alignments(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_common_ends_equal_an_intersection(seed):
    pick = random.Random(seed)
    share = pick.choice([0.02, 0.2, 0.9])
    whole = range(1, 600)
    a, b = ([x for x in whole if pick.random() > share] + [600] for _ in range(2))
    runs = token_alignment.common_ends(np.array(a), np.array(b))
    assert [a[i + k] for i, _, n in runs for k in range(n)] == sorted(set(a) & set(b))
    assert all(a[i : i + n] == b[j : j + n] for i, j, n in runs)


def test_remembered_words_are_freed():
    token_alignment._loaded[0] = {"made up": None}
    token_alignment.forget_words()
    assert not token_alignment._loaded


def test_remembered_words_take_little_memory():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f, open(f"{folder}/piece_bpe_32k.model", "rb") as m:
        aligner = token_alignment.Aligner(f.read(), m.read())
    aligner.align(" ".join(f"made{i}up" for i in range(20_000)))
    used = sum(sys.getsizeof(x) for x in aligner.values()) + sum(sys.getsizeof(part) for x in aligner.values() if isinstance(x, tuple) for part in x)
    assert used / len(aligner) * token_alignment.WORDS_KEPT < 30e6
