"""Text operators against plain Python versions of the same rules."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from llm.rows import ODD_TEXTS, documents, sentences
from starload.llm import bpe, compression_quality, main_text, mixing, quality_rules, repeated_text, simhash
from starload.llm import token_counts, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_simhash_groups_equal_all_pairs(spark):
    base = sentences(1, 30)
    near = [t.replace("river", "rivers", 1) for t in base]
    texts = ODD_TEXTS + base + near + base[:5]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))
    assert kept.columns == ["doc_id", "text", "source", "size"]


def test_simhash_of_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["a b c d"])
    assert simhash.drop_near_duplicates(docs.union(docs)).count() == 1
    assert simhash.near_duplicate_groups(docs.where("false")).count() == 0


def test_bpe_equals_library_and_round_trips(spark):
    reference = Tokenizer.from_file(bpe.default_tokenizer())
    texts = ODD_TEXTS + ["It's <|endoftext|> ΑΣ, é ½ 42!!", "naïve<|startoftext|>x"] + sentences(2, 5)
    for row in bpe.encoded(documents(spark, texts), bpe.tokenizer_description(bpe.default_tokenizer())).collect():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_token_counts_equal_unigram_model():
    rng = random.Random(3)
    scores = {token_counts.START: -9_000_000} | {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): -rng.randint(1, 10**7) for _ in range(60)
    } | {c: -9_500_000 for c in "abc"}
    model = Tokenizer(models.Unigram([("?", 0.0)] + [(p, s / 1e6) for p, s in scores.items()], 0, False))
    words = ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(300)]
    counts = token_counts.WordCounts(scores)
    assert counts.count([None, "", " ".join(words)])[:2] == [0, 0]
    assert [counts[w] for w in words] == [len(model.encode(token_counts.START + w).ids) for w in words]


def test_mix_meets_budgets(spark):
    texts = ODD_TEXTS + [s[: 20 + 7 * i] for i, s in enumerate(sentences(4, 90))]
    docs = documents(spark, texts)
    rows = mixing.with_copies(docs).select("row.*", "copies", "target").collect()
    taken, size, target = {}, {}, {}
    for r in rows:
        n = len(WORD.findall(r["text"] or ""))
        taken[r["source"]] = taken.get(r["source"], 0) + n * r["copies"]
        size[r["source"]] = size.get(r["source"], 0) + n
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert len(rows) == len(texts)
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(docs).count() == sum(r["copies"] for r in rows)


def test_budget_takes_one_of_two_very_long_texts():
    assert mixing.fit_counts(np.array([129_999, 130_000]), np.array([1, 1]), 150_000).tolist() == [0, 1]
    assert mixing.fit_counts(np.array([129_999, 130_000]), np.array([1, 1]), 120_000).tolist() == [0, 0]


def test_quality_features_equal_plain_counts(spark):
    texts = ODD_TEXTS + sentences(7, 40, 90) + ["a b c\nx\na b c\n\n \nx #*$", "a b c a b c a b"]
    for row in quality_rules.text_features(documents(spark, texts), ["doc_id"]).collect():
        text = texts[row["doc_id"]] or ""
        words, places = WORD.findall(text), {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i : i + 3]), []).append(i)
        covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert (row["n_dup_lines"], row["n_symbols"]) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))


def test_rejection_bound_is_exact():
    # No rejection among n: (1 - p)^n = error.
    assert quality_rules.rejection_bound(0, 300, 0.05) == pytest.approx(1 - 0.05 ** (1 / 300))
    assert quality_rules.rejection_bound(300, 300, 0.05) == 1.0


def test_cutoffs_reject_symbols_and_spare_good_text(spark):
    good, bad = sentences(8, 1_500, 70), [s.replace(" ", "### ") for s in sentences(9, 60, 70)]
    docs = documents(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 1_500).cast("int").alias("quality"))
    features = quality_rules.text_features(docs, ["doc_id"])
    kept = quality_rules.judged(features, quality_rules.choose_cutoffs(features, labels)).where("kept").select("doc_id")
    failed = features.where(quality_rules.base_failed()).where("doc_id < 1500").count()
    assert kept.where("doc_id >= 1500").count() == 0
    assert kept.where("doc_id < 1500").count() >= 0.96 * (1_500 - failed)


def _shares(spark, n, **counts):
    """Features of ``n`` texts made up for the test, by SQL expression."""
    plain = {"n_words": "100L", "word_chars": "500L", "n_symbols": "0L", "n_capitals": "0L", "n_dup_lines": "0L", "n_lines": "9", "n_repeat_words": "0L"}
    return spark.range(n).selectExpr("id AS doc_id", *[f"{v} AS {k}" for k, v in (plain | counts).items()])


def test_cutoffs_need_408_good_texts(spark):
    # Without rejections, n texts prove 1% if 0.99^n <= 0.05 / 3 strata.
    features = _shares(spark, 408)
    labels = features.selectExpr("doc_id", "1 AS quality")
    assert quality_rules.choose_cutoffs(features, labels) == {(rule, 0): 0.0 for rule in quality_rules.RULES}
    few = labels.where("doc_id > 0")
    assert quality_rules.choose_cutoffs(features, few) == {}
    assert quality_rules.choose_cutoffs(features.union(features), few) == {}  # repeated rows prove nothing


def test_all_rules_together_reject_few_good_texts(spark):
    # Each rule alone would reject 0.5% of the texts, other ones each time.
    n = 4_000
    odd = {c: f"if(id % 200 = {k}, {v}, 0L)" for k, (c, v) in enumerate({"n_symbols": "100L", "n_repeat_words": "20L", "n_dup_lines": "3L", "n_capitals": "90L"}.items())}
    features = _shares(spark, n, **odd)
    cutoffs = quality_rules.choose_cutoffs(features, features.selectExpr("doc_id", "1 AS quality"))
    rejected = quality_rules.judged(features, cutoffs).where("not kept").count()
    assert rejected == n // 200 and cutoffs["symbols", 0] == 0.0
    assert quality_rules.rejection_bound(rejected, n, 0.05 / 3) <= 0.01 < quality_rules.rejection_bound(2 * rejected, n, 0.05 / 3)


def test_repeated_strings_equal_brute_force(spark, monkeypatch):
    rng = random.Random(10)
    passages = ["".join(rng.choices("abc é", k=rng.randint(150, 420))) for _ in range(8)]
    texts = ODD_TEXTS + ["ab" * 150, "q" * 200]
    texts += ["".join(rng.choice(passages)[rng.randint(0, 20) :] if rng.random() < 0.6 else "".join(rng.choices("xyz", k=60)) for _ in range(4)) for _ in range(60)]
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for s in range(len(d) - 199):
            seen[d[s : s + 200]] = seen.get(d[s : s + 200], 0) + 1
    for at_once in (repeated_text.RUNS_SORTED, 3):
        monkeypatch.setattr(repeated_text, "RUNS_SORTED", at_once)
        for row in repeated_text.without_repeats(documents(spark, texts)).collect():
            d = data[row["doc_id"]]
            gone = np.zeros(len(d), bool)
            for s in range(len(d) - 199):
                if seen[d[s : s + 200]] > 1:
                    gone[s : s + 200] = True
            assert bytes(row["kept"]) == bytes(np.frombuffer(d, np.uint8)[~gone])
            assert row["n_spans"] == int(np.diff(np.concatenate([[0], gone.astype(int)])).clip(0).sum())


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(700)]
    rows += [(700, None), (701, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (702, [float("nan")] * 6), (703, rows[3][1]), (704, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()
    usable = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    for query in (i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[query] @ v), i) for i, v in usable.items() if i != query)[:5]
        got = sorted((r["rank"], -r["score"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [(s, i) for _, s, i in got] == best
    assert vector_search.top_k(vectors.where("false"), vectors).count() == 0


def test_repeated_query_has_one_result(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], "vec_id long, embedding array<double>")
    query = vectors.where("vec_id = 3")
    found = vector_search.top_k(vectors, query.union(query), k=20).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == list(range(29, 9, -1))


def test_main_text_leaves_surroundings_out():
    page = (
        "<html><head><title>T</title></head><body><header>Site <a>Home</a></header><div class='ad'>Buy now</div><article><h1>Head</h1>"
        "<p>Some <b>bold</b>\n text &amp; more<br>words here.</p><form>Your name</form><p>End.</p></article>"
        "<section id=comments><p>I like it very much indeed</p></section><footer>&copy; us</footer></body></html>"
    )
    costs = {"article": 100.0, "/article": 100.0}
    assert main_text.main_text(page, costs) == "Head\n\nSome bold text & more words here.\n\nEnd."
    assert [main_text.main_text(p, costs) for p in (None, "", "<p></p>", "<!-- open", "<a b='")] == ["", "", "", "", "<a b='"]


def test_main_text_of_a_short_article_beside_long_surroundings():
    # Made-up pages: as many words around the article as readers, adverts or a plain element may add.
    page = "<body><nav>Home</nav><article><p>{}</article>{}<footer>us</footer>"
    learnt = page.format("<h1>Head</h1><p>" + sentences(18, 1)[0], "<div class=ad>Buy now</div>")
    n = main_text.border_counts(learnt)
    costs = {t: 0.02 + 100 * (n[t, True] / (n[t, True] + n[t, False])) ** 4 for t, _ in n}
    for words, around in ((200, "<section id=comments><p>{}</section>"), (200, "<div class=ad>{}</div>"), (30, "<div>{}</div>")):
        others = around.format(sentences(19, 1, words)[0])
        assert main_text.main_text(page.format("Just eight words are all that it has.", others), costs) == "Just eight words are all that it has."
    parts = sentences(20, 3, 9)
    for tag in ("div", "h1"):
        assert main_text.main_text(page.format("".join(f"<{tag}>{t}</{tag}>" for t in parts), ""), costs) == "\n\n".join(parts)


def test_best_stretch_equals_brute_force():
    pick = random.Random(21)
    for _ in range(200):
        items = [("", pick.choice(["p", "article", "/article", "b"])) if pick.random() < 0.5 else ("w " * pick.randrange(5), "") for _ in range(12)]
        costs, in_article = {"p": 1.5, "article": 4.0, "/article": 4.0, "b": 0.5}, pick.random() < 0.5
        depths = [sum((t == "article") - (t == "/article") for _, t in items[: i + 1]) for i in range(len(items))]
        values = [-costs[t] if t else len(x.split()) for x, t in items]
        spans = [(i, j) for j in range(1, 13) for i in range(j) if not in_article or min(depths[i:j]) > 0]
        scores = [0.0, *(sum(values[i:j]) for i, j in spans)]
        assert abs(main_text._best_stretch(items, costs, in_article)[0] - max(scores)) < 1e-9


def test_main_text_of_unclosed_declarations_is_quick():
    assert main_text.main_text("<p>a" + "<!" * 500_000, {}) == "a"


def test_main_text_within_marked_wrappers():
    story = " ".join(sentences(14, 1, 80))
    side = "<div class='sidebar'>Older posts</div><ol class=comments><li class=comment>Nice</ol>"
    for inner in (f"<article><p>{story}</article>", f"<div><p>{story}</div>"):
        for wrapper in ("div class='site-content has-sidebar'", "form id=page"):
            page = f"<body><div>Site</div><{wrapper}>{inner}{side}</{wrapper.split()[0]}></body>"
            assert main_text.main_text(page, {}) == story


def test_main_text_after_elements_without_end_tags():
    story = " ".join(sentences(15, 1, 80))
    assert main_text.main_text(f"<p class=notice>We use cookies<p>{story}<p>End.", {}) == f"{story}\n\nEnd."
    assert main_text.main_text(f"<ul><li class=ad>Buy <b>now</b><li>{story}</ul><p>End.", {}) == f"{story}\n\nEnd."
    assert main_text.main_text(f"<section><div class=ad>Buy now</section><p>{story}", {}) == story


def test_compression_model_tells_held_out_text_apart():
    good, bad = sentences(12, 200), [s.upper().replace(" ", "!! ") for s in sentences(13, 200)]
    score = compression_quality.fit(good[:150] + bad[:150], [1] * 150 + [0] * 150).scorer()
    assert all(score(t) > 0.7 for t in good[150:]) and all(score(t) < 0.3 for t in bad[150:])
    assert 0 <= score(None) <= 1 and score("") == score(None)
    assert compression_quality.fit([], []).scorer()("text") == 0.5


def test_compression_model_learns_from_whole_texts(spark):
    # The texts only differ after 9,000 characters.
    good, bad = sentences(16, 40), [s.upper().replace(" ", "!! ") for s in sentences(17, 40)]
    docs = documents(spark, ["same line\n" * 900 + t for t in good + bad])
    labels = docs.select("doc_id", (F.col("doc_id") < 40).cast("int").alias("quality"))
    score = compression_quality.fit_on_tables(docs, labels).scorer()
    assert score(good[0]) > 0.7 and score(bad[0]) < 0.3
