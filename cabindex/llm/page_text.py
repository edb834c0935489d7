"""Main text of web pages: the contiguous part of a page with the highest score.

A page is read as a sequence of words and tags. Words score positive and tags negative,
and so do blocks of words in menus, adverts and the like. How much, is learned from
pages that mark their article themselves. One scan finds the part with the highest sum.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Pages that weights are learned from, at most.
LEARNED_PAGES = 500

# Elements that mark the main text in labelled pages. They are no features themselves.
MAIN = {"article", "main"}
# Elements whose content is never shown as text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "select", "textarea", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements within a line; all others begin a new block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that shape text anywhere in a page, and so say nothing about which part it is.
PLAIN = INLINE | set(
    "article main html body div section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption center details summary".split()
)
# Elements that end without an end tag where one of the same kind begins, unless the list or table
# that they are in ended or another one began: which of them end, and what bounds the search.
CELLS, GROUPS = ({"td", "th"}, {"tr", "table"}), ({"thead", "tbody", "tfoot"}, {"table"})
ITEMS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(CELLS[0], CELLS),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(GROUPS[0], GROUPS),
}
# A paragraph also ends where one of these begins.
ENDS_PARAGRAPH = set(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)
PARAGRAPH = ({"p"}, {"button", "caption", "object", "table", "td", "th"})
# Outside of articles, a part with this many links is a menu if this share of its words is in them.
MENU_LINKS = 4
MENU_SHARE = 0.8
# A tag counts at most as much against a part as this many words for it.
TAG_WORDS = 1
# Names of elements and words in class, id and role that stand for other parts of a page than
# its main text; these are not learned. They say nothing on elements that hold the main text.
ASIDE = set("""
nav header footer aside form dialog ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent
cookie cookies disclaimer menu navigation newsletter notice pager pagination popup promo related reply share sidebar
social sponsored subscribe toolbar widget
""".split())
ASIDE_WORD = -2.0
# A block of such words counts at most as much against a part as this many words for it, however
# long it is: its text is left out anyway, and the main text may go on after it.
ASIDE_BLOCK = 3.0
# Elements that are such a part as a whole, even if they hold most of a page.
ALWAYS_ASIDE = {"nav", "header", "footer", "aside", "dialog"}

WORD = re.compile(r"\S+")


@dataclass(slots=True, eq=False)
class Element:
    """An element of a page, with its place among the others and the words in it."""

    tag: str
    parent: Element | None
    own: set[str]
    main: bool
    hidden: bool
    # Words in the element, and those of them that are in no element within it that is named as another part.
    words: int = 0
    plain_words: int = 0
    links: int = 0
    link_words: int = 0
    features: frozenset[str] = frozenset()


class PageReader(HTMLParser):
    """Reads a page into ``items``: texts and tags with the element they are in, and their block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.items: list[tuple[str | None, str, Element, int]] = []
        self._open = [Element("", None, set(), False, False)]
        self._elements = self._open[:]
        self._open_tags: Counter = Counter()
        self._block = 0
        end = html.rfind("<")
        cut = end >= 0 and ">" not in html[end:] and re.match("[a-zA-Z/!?]", html[end + 1 : end + 2])
        self.feed(html[:end] if cut else html)  # a page may be cut off within a tag
        self.close()
        self._set_features()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ITEMS:
            self._end_first(*ITEMS[tag])
        elif tag in ENDS_PARAGRAPH:
            self._end_first(*PARAGRAPH)
        parent = self._open[-1]
        self._tag(tag, parent)
        if tag not in VOID:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            own = ({tag} - PLAIN) | set(re.split(r"[^a-z]+", names.lower())) - MAIN - {""}
            self._open.append(Element(tag, parent, own, parent.main or tag in MAIN, parent.hidden or tag in HIDDEN))
            self._elements.append(self._open[-1])
            self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._end_first({tag}, set())

    def _end_first(self, tags: set[str], bounds: set[str]) -> None:
        """End the innermost open element with one of these tags, and all in it. Pages are not searched for what isn't open."""
        if not any(self._open_tags[tag] for tag in tags):
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag in tags:
                self._tag(self._open[i].tag, self._open[i])
                self._open_tags.subtract(element.tag for element in self._open[i:])
                del self._open[i:]
                return
            if self._open[i].tag in bounds:
                return

    def _tag(self, tag: str, element: Element) -> None:
        if tag not in INLINE:
            self._block += 1
        elif tag == "br":
            self.items.append((" ", "", self._open[-1], self._block))
        self.items.append((None, tag, element, self._block))

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self.items.append((data, "", element, self._block))
            n = len(WORD.findall(data))
            element.words += n
            element.plain_words += n

    def _set_features(self) -> None:
        """Gives each element its own features and those around it, without names that only seem to set it aside."""
        for element in reversed(self._elements[1:]):
            element.parent.words += element.words
            element.parent.links += element.links + (element.tag == "a")
            element.parent.link_words += element.words if element.tag == "a" else element.link_words
            if not element.main and element.links >= MENU_LINKS and element.link_words >= MENU_SHARE * element.words:
                element.own.add("menu")
            if element.own.isdisjoint(ASIDE):
                element.parent.plain_words += element.plain_words
        main_elements = self._holders()
        page = self._elements[0]
        # For elements that are no other part themselves: words outside them that are in no other part.
        outside = {page: 0}
        for element in self._elements[1:]:
            around, named = element.parent, not element.own.isdisjoint(ASIDE)
            if around in outside:
                rest = outside[around] + around.plain_words - (0 if named else element.plain_words)
                if named and element.tag not in ALWAYS_ASIDE:
                    most = 2 * element.words > page.words and element.plain_words > 9 * rest
                    if most or element.tag in ("html", "body") or main_elements.get(element, 0) > rest:
                        element.own -= ASIDE
                        named = False
                if not named:
                    outside[element] = rest
            element.features = around.features | element.own if element.own else around.features

    def _holders(self) -> dict[Element, float]:
        """The main and article elements and all around them, with the words that speak for them.

        Comments and teasers may be articles too. So of several articles only the longest
        counts, and only by its words.
        """
        holders: dict[Element, float] = {}
        for tag in MAIN:
            same = [e for e in self._elements if e.tag == tag]
            element = max(same, key=lambda e: e.words, default=None)
            n = math.inf if len(same) == 1 else element.words if element else 0
            while element:
                holders[element] = max(n, holders.get(element, 0))
                element = element.parent
        return holders


def feature_counts(page: str) -> Counter:
    """How often the features and tags of a page stand around or in its main text, and how often elsewhere."""
    counts: Counter = Counter()
    for text, tag, element, _ in PageReader(page).items:
        if text is None:
            counts["tag", tag, element.main] += 1
        elif n := len(WORD.findall(text)):
            for feature in element.features:
                counts["word", feature, element.main] += n
    return counts


class Weights:
    """Scores of words by the features around them, and of tags, from counts over pages with labelled main text."""

    def __init__(self, counts: dict[tuple[str, str, bool], int]):
        # The logarithm of the odds that what a feature stands around is main text.
        self.word = {name: self._odds(counts, kind, name) for kind, name, _ in counts if kind == "word"}
        self.word.update(dict.fromkeys(ASIDE, ASIDE_WORD))
        tags = {name: self._odds(counts, kind, name) for kind, name, _ in counts if kind == "tag"}
        self.tag = {tag: max(-TAG_WORDS, min(-0.1, odds)) for tag, odds in tags.items()}

    @staticmethod
    def _odds(counts: dict[tuple[str, str, bool], int], kind: str, name: str) -> float:
        return math.log((counts.get((kind, name, True), 0) + 1) / (counts.get((kind, name, False), 0) + 1))

    def of_word(self, features: frozenset[str]) -> float:
        """1 for words in the main text, less the more a feature around them speaks against it."""
        return 1 + min((self.word.get(f, 0.0) for f in features if self.word.get(f, 0.0) < -1), default=0.0)


def main_text(html: str, weights: Weights) -> str:
    """The blocks of the best part of a page, joined by line breaks; empty if nothing scores above 0."""
    items = PageReader(html).items
    known: dict[frozenset[str], float] = {}
    best, total, begin, found, aside = 0.0, 0.0, 0, (0, 0), 0.0
    for i, (text, tag, element, _) in enumerate(items):
        what = element.features
        if what not in known:
            known[what] = weights.of_word(what)
        score = weights.tag.get(tag, -0.1) if text is None else known[what] * len(WORD.findall(text))
        if known[what] > 0:
            aside = 0.0
        else:
            score = max(score, -ASIDE_BLOCK - aside)
            aside += score
        total += score
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, found = total, (begin, i + 1)
    blocks: dict[int, list[str]] = {}
    for text, _, element, block in items[slice(*found)]:
        if text is not None and known[element.features] > 0:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all pages of a task, as rows."""
    counts: Counter = Counter()
    for batch in batches:
        for page in batch.column(0):
            counts.update(feature_counts(page.as_py()))
    rows = [{"kind": kind, "name": name, "main": main, "n": n} for (kind, name, main), n in counts.items()]
    yield pa.RecordBatch.from_pylist(rows, pa.schema({"kind": "string", "name": "string", "main": "bool", "n": "int64"}))


def learned_weights(pages: DataFrame, most: int = LEARNED_PAGES) -> Weights:
    """Weights from up to ``most`` pages with an article element, chosen by a hash of their html.

    Pages are read and counted in tasks; only the counts of their features are collected.
    """
    key = F.xxhash64("html")
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    # Only keys are compared first, so tasks send no pages but the chosen ones.
    last = labelled.select(key.alias("key")).distinct().orderBy("key").limit(most).agg(F.max("key")).first()[0]
    chosen = labelled.where(key <= F.lit(last)).select("html").distinct()
    counts = chosen.mapInArrow(_counted, "kind string, name string, main boolean, n long")
    totals = counts.groupBy("kind", "name", "main").agg(F.sum("n").alias("n")).collect()
    return Weights({(row.kind, row.name, row.main): row.n for row in totals})


def main_text_column(html: Column, weights: Weights) -> Column:
    """Column with the main text of a page; null and empty pages have an empty one."""

    @arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", weights) for page in column], pa.string())

    return run(html)
