"""Main text of web pages, from flat text blocks and a decision tree.

A page is cut into blocks of text at its block-level tags. A block is described by
its words and link density, those of its neighbours, and whether it stands in an
article or in a part that names itself page furniture. A decision tree, trained
on the small labelled table below, tells the main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reviewhouse.llm.frames import read_table, without
from reviewhouse.llm.words import pieces

# Comments, tags (quoted values may hold ">"), and text.
TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)", re.S)
# Elements whose content is no text of the page, as far as they are closed.
NO_TEXT = set("script style noscript template svg math title select textarea iframe object".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
FURNITURE = set("nav aside footer form dialog menu button fieldset".split())
NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Names of what is no part of an article, also when an article lies in it, ...
ASIDES = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promoted promotion related recommended recommendations comment comments disqus reply replies responses".split())
# ... and of what surrounds articles, which layouts also give to wrappers of the whole page.
SURROUNDINGS = set("banner cookie cookies consent gdpr notice notices alert popup modal newsletter subscribe signup login search sidebar side menu nav navbar navigation breadcrumb breadcrumbs toolbar share sharing social footer masthead widget widgets complementary contentinfo".split())
# Words that go with these. A name with any other word, such as side-effects or has-sidebar, speaks of something else.
NEUTRAL = set("area bar block body bottom box button buttons center column container content count footer form group header icon inner item items label left link links list main mobile outer page panel post primary right row secondary section site slot text thread title top unit wrap wrapper".split())

# A small labelled table, made up for training: pages as parts in order, with 1 for main text and 0 for the rest.
LABELLED = [
    [
        (0, "<header><a href=/>Harbour News</a></header><nav><ul><li><a href=/a>World</a></li><li><a href=/b>Sport</a></li></ul></nav>"),
        (1, "<article><h1>Ferry returns</h1><p>The old ferry crossed the bay again on Monday after two years in the yard.</p><p>It rained.</p><p>Read the <a href=/r>full report of the harbour office</a>.</p>"),
        (0, "<div class='share'>Tell your friends about this story</div><section id=comments><p>I was on board and it was a lovely trip with my whole family.</p></section>"),
        (0, "</article><aside><p>More stories from the coast that our readers liked this week.</p></aside><footer>All about the harbour, since 1950</footer>"),
    ],
    [
        (0, "<div class=menu><a href=/1>Home</a> <a href=/2>Recipes</a></div><div class=cookie-notice>We use cookies to make this site better for every visitor who comes here.</div>"),
        (1, "<div><h2>Bread in a pot</h2><p>Mix flour, water and salt, wait a night, and bake the dough in a hot pot with its lid on.</p><p>Let it cool before you cut the loaf into slices.</p></div>"),
        (0, "<form>Your address <input name=a> Send me recipes every single week of the year</form><p><a href=/3>Next: soup</a></p><p><a href=/4>Imprint</a></p>"),
    ],
    [
        (0, "<p><a href=/x>Start</a></p><p><a href=/y>Archive</a></p>"),
        (1, "<main><p>Short.</p><p>A letter came in spring and said that the bridge would close for good.</p><ul><li>Walk</li><li>Swim</li></ul></main>"),
        (0, "<div class='ad'>Buy new boots now, they last for ten winters and cost less than a coat.</div><footer><p>Contact</p></footer>"),
    ],
    [
        (0, "<table><tr><td><a href=/p>Products</a></td><td><a href=/q>Prices</a></td></tr></table>"),
        (1, "<p>Our workshop has mended clocks since the war, and we still do so by hand in the same two rooms.</p><p>Bring yours on any weekday and we will look at it while you wait.</p>"),
        (0, "<p>Map</p><p><a href=/m>Where to find us</a></p>"),
    ],
    [
        (0, "<p><a href=/>Up</a></p>"),
        (1, "<article><p>Snow fell on the pass.</p><p><a href=/k>Karl</a></p><p>Done.</p></article>"),
        (0, "<ul><li><a href=/1>Older</a></li><li><a href=/2>Newer</a></li></ul>"),
    ],
    [
        (0, "<div class=cookie-notice><p>We and our partners store small files on your device to measure visits, and you can change your choice at any time in the settings.</p></div><p><a href=/>Home</a></p>"),
        (1, "<h1>Notes</h1><p>Plant beans in May.</p><p>Water them well.</p><p>Pick them in August.</p><p>Enjoy!</p>"),
        (0, "<aside><p>Our gardener answers your questions every Friday from nine to twelve, by telephone or in the shop.</p></aside><div class=footer>Green Shop</div>"),
    ],
    [(1, "<p>It works.</p><p>This page is empty so far.</p><p>Come back soon.</p>")],
    [(1, "<div>One line only</div>")],
    [
        (0, "<ul><li><a href=/1>Poems</a></li><li><a href=/2>Letters</a></li></ul>"),
        (1, "<div><p>The moon is up.</p><p>The lake is still.</p><p>No boat, no bird.</p><p>Good night.</p></div>"),
        (0, "<div class=related><p>You may also want to read the long letter that the poet wrote to her brother in winter.</p></div>"),
    ],
    [
        (1, "<h2>Opening hours</h2><p>Monday to Friday, nine to five.</p><ul><li>Closed on holidays</li><li>Open late in June</li></ul><p>Ring the bell.</p>"),
        (0, "<p><a href=/a>About us</a></p><p><a href=/b>Jobs</a></p><div id=newsletter>Get our letter with news from the museum and its friends once a month, free of charge.</div>"),
    ],
    [
        (1, "<p>The last bus to the valley leaves at nine, and in winter it waits for the evening train from the city.</p>"),
        (0, "<p><a href=/t>Timetable</a></p><p>Page 3</p><p><a href=/u>Fares</a></p>"),
    ],
]


@dataclass
class Block:
    text: str
    start: int
    words: int
    linked: int
    article: bool
    furniture: bool


@dataclass(frozen=True)
class Place:
    """What the open elements tell about a place in the page."""

    article: bool = False
    furniture: bool = False  # by an element that is no part of an article
    aside: bool = False  # by the name of one
    surrounding: bool = False  # by a name that may also be that of a wrapper

    def inside(self, tag: str, names: list[str]) -> Place:
        kinds = {kind for name in names for kind in [name_kind(name)]}
        own = tag in FURNITURE or (tag == "header" and not self.article)
        if tag in ARTICLE:
            return Place(True, self.furniture, (self.aside and tag != "main") or "aside" in kinds, False)
        if tag in ("html", "head", "body"):
            return self
        return Place(self.article, self.furniture or own, self.aside or "aside" in kinds, self.surrounding or "surrounding" in kinds)


def name_kind(name: str) -> str | None:
    """Whether a class or id names an ``aside`` or a ``surrounding`` part of a page."""
    words = [w.lower() for w in NAME_PARTS.findall(name)]
    if any(len(w) > 1 and w not in ASIDES and w not in SURROUNDINGS and w not in NEUTRAL for w in words):
        return None
    return "aside" if ASIDES.intersection(words) else "surrounding" if SURROUNDINGS.intersection(words) else None


def tokens_of(page: str) -> Iterator[re.Match]:
    """Tags and texts of a page without elements that hold no text."""
    at, unclosed = 0, set()
    while token := TOKENS.match(page, at):
        at = token.end()
        name = (token[2] or "").lower()
        if name in NO_TEXT and not token[1] and not token[3].endswith("/") and name not in unclosed:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            if end:
                at = end.end()
                continue
            unclosed.add(name)  # none further on is closed either
            if name in ("script", "style"):
                return
        yield token


def blocks_of(page: str) -> list[Block]:
    """Text blocks of a page in order, with character references decoded and white space made single."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, Place]] = [("", Place())]
    parts: list[tuple[str, bool]] = []
    start, in_link = 0, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
        if text:
            linked = sum(len(t.split()) for t, link in parts if link)
            place = open_tags[-1][1]
            blocks.append(Block(text, start, len(text.split()), linked, place.article, place.furniture or place.aside or place.surrounding))
        parts.clear()

    for token in tokens_of(page):
        end, name, attributes, text = token.groups()
        if text is not None:
            if not parts:
                start = token.start()
            parts.append((text, in_link > 0))
            continue
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            in_link = 0 if end else 1
        names = [] if end or not attributes else " ".join("".join(found) for found in NAMED.findall(attributes)).split()
        inline = name in INLINE and not (name == "span" and any(name_kind(n) for n in names))
        if inline and not (end and open_tags[-1][0] == name):
            continue
        close()
        if name in VOID or (attributes.endswith("/") and name in NO_TEXT):
            continue
        if end:
            # Close the nearest such element and what was left open in it; ignore an end without a start.
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == name:
                    del open_tags[i:]
                    break
        elif name != "p" or names:  # paragraphs are often left open
            if name == "p" and open_tags[-1][0] == "p":
                open_tags.pop()
            open_tags.append((name, open_tags[-1][1].inside(name, names)))
    close()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """For each block: words and link density of it, the one before and the one after; article; furniture."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    flags = np.array([(b.article, b.furniture) for b in blocks], float).reshape(-1, 2)
    return np.hstack([own, np.vstack([edge, own[:-1]])[: len(own)], np.vstack([own[1:], edge])[: len(own)], flags])


class Tree:
    """A decision tree that splits where the Gini impurity falls most."""

    def __init__(self, x: np.ndarray, y: np.ndarray, depth: int = 5) -> None:
        self.value, self.column = bool(2 * y.sum() >= len(y)), -1
        best = len(y) * self._impurity(y)
        if depth == 0 or best == 0:
            return
        # Columns that describe the place in the page come first, so they win ties.
        for column in reversed(range(x.shape[1])):
            values = np.unique(x[:, column])
            for limit in (values[1:] + values[:-1]) / 2:
                low = x[:, column] <= limit
                cost = low.sum() * self._impurity(y[low]) + (~low).sum() * self._impurity(y[~low])
                if cost < best - 1e-9:
                    best, self.column, self.limit = cost, column, limit
        if self.column >= 0:
            low = x[:, self.column] <= self.limit
            self.low, self.high = Tree(x[low], y[low], depth - 1), Tree(x[~low], y[~low], depth - 1)

    @staticmethod
    def _impurity(y: np.ndarray) -> float:
        share = y.mean()
        return 2 * share * (1 - share)

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.column < 0:
            return np.full(len(x), self.value)
        return np.where(x[:, self.column] <= self.limit, self.low.predict(x), self.high.predict(x))


def train() -> Tree:
    """Fit the tree to the labelled table."""
    xs, ys = [], []
    for parts in LABELLED:
        blocks = blocks_of("".join(part for _, part in parts))
        ends = np.cumsum([len(part) for _, part in parts])
        xs.append(features(blocks))
        ys.append(np.array([parts[int(np.searchsorted(ends, b.start, "right"))][0] for b in blocks]))
    return Tree(np.vstack(xs), np.concatenate(ys))


def main_text(page: str, tree: Tree) -> str:
    blocks = blocks_of(page)
    if not blocks:
        return ""
    return " ".join(b.text for b, main in zip(blocks, tree.predict(features(blocks)), strict=True) if main)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of the page, and ``n_chars``, its length.

    The text is empty for a null or empty page and for one without main text. Other columns stay; those
    named ``text`` or ``n_chars`` are replaced.
    """
    pages = without(pages, "text", "n_chars")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = train()
        for batch in pieces(batches, "html"):
            texts = [main_text(page or "", tree) for page in batch.column("html").to_pylist()]
            kept = batch.drop_columns(["html"])
            yield pa.record_batch([*kept.columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*kept.schema.names, "text", "n_chars"])

    own = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.drop("html").schema)
    return pages.mapInArrow(extracted, own + "text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
