"""Small documents for the text operators.  All text here, personal data and
keys included, is made up for the tests."""

import random

ODD_TEXTS = [None, "", " \n\t ", "a", "one two", "x" * 3_000, "go " * 400, "é ü 😀 \x0b ñ"]


def documents(spark, texts, first_id=0):
    """Rows (doc_id, text, source, size): the last column's name is one that
    operators use themselves."""
    rows = [(first_id + i, t, None if i % 7 == 3 else f"s{i % 3}", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def sentences(seed: int, n: int, words: int = 60) -> list[str]:
    pick = random.Random(seed)
    stock = ["river", "stone", "of", "the", "a", "light", "under", "green", "walks", "seven", "cold", "morning", "with", "paper"]
    return [" ".join(pick.choices(stock, k=words)) for _ in range(n)]
