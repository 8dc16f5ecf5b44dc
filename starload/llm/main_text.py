"""Main text of web pages as the best-scoring stretch of their tokens.

Words score positive and tags negative.  What a tag costs is learnt from pages
that mark their own article: tags that usually stand between article and
surroundings cost much, tags within running text little.  One linear scan
finds the contiguous stretch with the highest sum; where a page has an
``article`` element, only one within it counts.  Elements that never hold
article text (menus, scripts, ...) count as empty and are left out of the
stretch.  So are elements whose names only suggest it (adverts, comments, ...),
but each of those is scanned as well, as it may be a wrapper of the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import table

#: Elements whose content is never article text.
SKIPPED = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video map nav aside footer menu dialog "
    "button select textarea fieldset".split()
)
#: Class, id and role words of elements that are rarely the article.
MARKS = frozenset(
    "ad ads adv advert advertisement advertising adsense sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar sidenav aside footer cookie cookies consent gdpr notice notices notification alert popup modal "
    "overlay newsletter subscribe subscription signup login paywall comment comments commentlist disqus respond reply replies "
    "share sharing social related recommended recommendations widget toolbar pagination pager search complementary contentinfo".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Start tags that end an open element, up to the nearest container.
SIBLINGS = (
    {"li": ({"li"}, {"ul", "ol"}), "tr": ({"tr"}, {"table"})}
    | dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"}))
    | dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"}))
    | dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"}))
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript)\b[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"\bhidden\b|display\s*:\s*none", re.I)
#: Cost of a tag that no labelled page has, and pages to learn from.
UNSEEN, SAMPLE_PAGES = 0.05, 500
#: On pages without ``article`` elements, a marked element must have this many
#: words, and this many times the score of the rest, to be the main text.
MARKED_WORDS, MARKED_TIMES = 50, 10


def _is_skipped(name: str, rest: str, in_article: bool) -> bool:
    if name in SKIPPED or (name == "header" and not in_article):
        return True
    return bool(rest) and name not in ("html", "body", "main", "article") and bool(HIDDEN.search(NAMES.sub("", rest)))


def _is_marked(rest: str) -> bool:
    return any(p.lower() in MARKS for m in NAMES.finditer(rest or "") for p in NAME_PARTS.findall(m[1] or m[2] or m[3] or ""))


class _OpenElements:
    """The open elements of a page, each with the region around it."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int]] = []
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def last(self, names: Iterable[str]) -> int:
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=-1)

    def start(self, name: str, region: int) -> None:
        self.places.setdefault(name, []).append(len(self.stack))
        if name in BLOCKS or name in SKIPPED:
            self.blocks.append(len(self.stack))
        self.stack.append((name, region))

    def cut(self, place: int) -> int:
        """End the element at ``place`` and all in it; the region around it."""
        region = self.stack[place][1]
        while len(self.stack) > place:
            self.places[self.stack.pop()[0]].pop()
        while self.blocks and self.blocks[-1] >= place:
            self.blocks.pop()
        return region

    def ended_by_start(self, name: str) -> int:
        """Place of the element that a start tag ends, or -1."""
        same, containers = SIBLINGS.get(name, ((), ()))
        place = self.last(same)
        if place > self.last(containers):
            return place
        return self.last(["p"]) if name in BLOCKS and name != "option" else -1

    def ended_by_end(self, name: str) -> int:
        """Place of the element that an end tag ends, or -1: tags within a
        line end no block."""
        place = self.last([name])
        return place if name in BLOCKS or name in SKIPPED or not self.blocks or place > self.blocks[-1] else -1


def regions(page: str) -> list[tuple[list[tuple[str, str]], bool]]:
    """The page outside of all marked elements, then each marked element
    without those in it; and whether an ``article`` element starts there.

    A region holds (text, "") and ("", tag) in page order, without skipped
    elements; a tag is its lower-case name, with a slash if it ends an element,
    and a star if that element is skipped or marked.
    """
    out: list[list[tuple[str, str]]] = [[]]
    with_article: set[int] = set()
    at, region, opened = 0, 0, _OpenElements()  # region -1: skipped

    def back_to(outer: int, name: str) -> None:
        nonlocal region
        if outer != region:
            region = outer
            if region >= 0:
                out[region].append(("", f"/{name}*"))

    for m in TOKEN.finditer(page):
        if region >= 0 and m.start() > at:
            out[region].append((page[at : m.start()], ""))
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if m["end"]:
            place, before = opened.ended_by_end(name), region
            if place >= 0:
                back_to(opened.cut(place), name)
            if region == before and region >= 0:
                out[region].append(("", "/" + name))
            continue
        place = opened.ended_by_start(name)
        if place >= 0:
            ended = opened.stack[place][0]
            back_to(opened.cut(place), ended)
        if region >= 0:
            out[region].append(("", name))
        if name in VOID:
            continue
        around = region
        if region >= 0:
            if _is_skipped(name, m["rest"], opened.last(["article"]) >= 0):
                region = -1
            elif name == "article":
                if not _is_marked(m["rest"]):
                    with_article.add(region)
            elif name == "form" or (name not in ("html", "body", "main") and _is_marked(m["rest"])):
                out.append([])
                region = len(out) - 1
            if region != around:
                out[around][-1] = ("", name + "*")
        opened.start(name, around)
    if region >= 0 and at < len(page):
        out[region].append((page[at:], ""))
    return [(items, i in with_article) for i, items in enumerate(out)]


def border_counts(page: str) -> Counter:
    """How often each tag stands between text of the page's own ``article``
    element and text outside it (True), or between text on one side (False).
    Tags within the article never count as its border."""
    counts: Counter = Counter()
    between: list[tuple[str, bool]] = []
    inside, last = 0, False
    found = regions(page)
    for text, tag in next((items for items, has_article in found if has_article), found[0][0]):
        if tag:
            inside += (tag == "article") - (tag == "/article")
            between.append((tag, inside > 0 and tag != "article"))
        elif text.strip():
            counts.update((t, (inside > 0) != last and not within) for t, within in set(between))
            between, last = [], inside > 0
    counts.update((t, last and not within) for t, within in set(between))
    return counts


def _best_stretch(items: list[tuple[str, str]], costs: dict[str, float], in_article: bool) -> tuple[float, list[tuple[str, str]]]:
    """The score of the best stretch and its items.  ``in_article`` asks for one
    within an ``article`` element."""
    best, best_span, total, start, inside = 0.0, (0, 0), 0.0, 0, 0
    for i, (text, tag) in enumerate(items):
        inside += (tag == "article") - (tag == "/article")
        if total <= 0 or (in_article and inside <= 0):
            total, start = 0.0, i
        total += -costs.get(tag, UNSEEN) if tag else len(text.split())
        if total > best and (inside > 0 or not in_article):
            best, best_span = total, (start, i + 1)
    return best, items[slice(*best_span)]


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """Blocks of the best stretch, separated by an empty line."""
    found = regions(page or "")
    has_article = any(article for _, article in found)
    best, stretch = 0.0, []
    for i, (items, article) in enumerate(found):
        if article == has_article:
            score, inside = _best_stretch(items, costs, has_article)
            if i and not has_article:
                score = (score - MARKED_WORDS) / MARKED_TIMES
            if score > best:
                best, stretch = score, inside
    blocks, block = [], []
    for text, tag in stretch:
        if not tag:
            block.append(text)
        elif tag == "br":
            block.append(" ")
        elif tag.strip("/*") in BLOCKS:
            blocks.append("".join(block))
            block = []
    blocks.append("".join(block))
    clean = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n\n".join(b for b in clean if b)


def learn_costs(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """Cost of each tag in words, from at most ``sample`` pages that have an
    ``article`` element, chosen by a hash of their id."""
    marked = pages.where(F.lower(html_col).contains("<article")).select(F.col(id_col).alias("id"))
    chosen = marked.orderBy(F.xxhash64("id"), "id").limit(sample).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = sum(map(border_counts, batch["html"]), Counter())
            yield pd.DataFrame([(t, b, n) for (t, b), n in total.items()], columns=["tag", "border", "n"])

    rows = (
        pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
        .where("html is not null")
        .join(F.broadcast(chosen), "id", "left_semi")
        .select("html")
        .mapInPandas(count, "tag string, border boolean, n long")
        .groupBy("tag")
        .agg(F.sum(F.when(F.col("border"), F.col("n")).otherwise(0)).alias("border"), F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "tag")
        .limit(1_000)
        .collect()
    )
    # A tag that always stands at a border costs as much as 100 words; one
    # that does so now and then must not cost a short paragraph its place.
    return {r["tag"]: 0.02 + 100 * (r["border"] / (r["n"] + 1)) ** 4 for r in rows}


def main_text_column(page: Column, costs: dict[str, float]) -> Column:
    """Main text of each page; empty for null and for pages without words."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p, costs) for p in pages], dtype=object)

    return extract(page)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is the article on each page?"""
    pages = table(spark, folder, "pages")
    text = main_text_column(pages["html"], learn_costs(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
