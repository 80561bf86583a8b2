"""Main text of web pages.

A page becomes a flat list of text blocks. What surrounds a block says much
about it: menus are short blocks full of links among others of their kind,
articles are long ones in a row. A decision tree, trained here on the small
table ``LABELLED``, decides on each block from its own and its neighbours'
word count and link density, and from the elements that hold it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is not text of the page.
UNSEEN = "script|style|title|noscript|template|iframe|object|svg|math|textarea|select|button"
#: Elements that do not part the text around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark"
    " meta link q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag, besides inline ones.
EMPTY = frozenset("hr source track param embed area base col".split())
#: Elements that end where the next of their kind begins.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
#: Elements that hold something else than the article.
ASIDE = frozenset("nav footer aside form menu dialog".split())
#: Words in the class, id or role of such elements.
ASIDE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " contentinfo cookie cookies consent disclaimer dialog disqus footer gdpr login menu modal nav navbar navigation"
    " newsletter notice popup promo promotion related replies respond search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
#: Words in the class, id or role of elements that hold the article.
ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())

_TOKENS = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<unseen>{UNSEEN})(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)
    |</?[a-z!?][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Where a block lies: beside the article, nowhere in particular, or in the article.
BESIDE, UNKNOWN, WITHIN = -1, 0, 1

#: Blocks of typical pages, each page in its order: words, words in links, place, and 1 for main text.
LABELLED = """
news page with a marked article
6 6 -1 0 | 9 0 -1 0 | 8 0 1 1 | 60 2 1 1 | 3 0 1 1 | 1 0 1 1 | 80 5 1 1 | 12 0 1 1 | 14 1 -1 0
short article
1 1 -1 0 | 1 1 -1 0 | 1 1 -1 0 | 12 0 -1 0 | 4 0 1 1 | 2 0 1 1 | 9 0 -1 0
one-word article
1 1 -1 0 | 30 0 -1 0 | 1 0 1 1 | 25 2 -1 0
article that quotes a link and ends with a unmarked page of a reference work
1 1 0 0 | 2 2 0 0 | 3 3 0 0 | 6 0 0 1 | 24 6 0 1 | 41 12 0 1 | 19 5 0 1 | 33 8 0 1 | 4 4 0 0 | 3 3 0 0 | 7 2 0 0
unmarked note
20 0 0 1 | 2 0 0 1
unmarked remark
7 0 0 1
unmarked story after a menu
1 1 0 0 | 1 1 0 0 | 18 0 0 1 | 22 0 0 1 | 13 0 0 1
list of links
5 5 -1 0 | 7 0 1 1 | 40 0 1 1 | 6 6 1 1 | 55 3 1 1 | 20 0 1 1 | 5 5 1 0 | 6 6 1 0 | 4 4 1 0 | 7 7 1 0 | 10 4 -1 0
encyclopedia article full of links
2 2 -1 0 | 3 3 -1 0 | 4 0 1 1 | 21 6 1 1 | 38 14 1 1 | 9 3 1 1 | 2 1 1 1 | 64 20 1 1 | 5 2 1 1 | 12 5 1 1 | 16 5 -1 0 | 44 12 -1 0
interview with short answers
5 2 -1 0 | 11 0 1 1 | 7 0 1 1 | 1 0 1 1 | 9 1 1 1 | 2 0 1 1 | 14 2 1 1 | 3 3 1 1 | 10 0 1 1 | 6 1 -1 0 | 25 0 -1 0
bare article
1 0 1 1 | 5 1 1 1 | 20 4 1 1 | 75 3 1 1
bare note
5 0 1 1 | 1 0 1 1
bare remark
20 0 1 1 | 5 5 -1 0 | 80 4 1 1
bare word
1 0 1 1
essay after a single menu link
6 6 -1 0 | 85 3 1 1 | 3 0 1 1 | 1 1 -1 0 | 70 0 -1 0
page of one menu
1 1 -1 0 | 80 4 1 1 | 6 6 -1 0 | 80 4 -1 0
article with long reader comments
3 3 -1 0 | 6 0 1 1 | 90 1 1 1 | 45 0 1 1 | 70 0 -1 0 | 35 1 -1 0 | 110 0 -1 0 | 8 2 -1 0
page without marked parts
1 1 0 0 | 1 1 0 0 | 2 2 0 0 | 1 1 0 0 | 7 0 0 1 | 48 0 0 1 | 75 4 0 1 | 15 0 0 1 | 62 0 0 1 | 9 3 0 0 | 2 2 0 0
old page, its text in table cells
2 2 0 0 | 3 3 0 0 | 2 2 0 0 | 6 0 0 1 | 130 3 0 1 | 85 0 0 1 | 4 0 0 1 | 58 1 0 1 | 3 3 0 0 | 3 3 0 0 | 6 0 0 0
page of paragraphs only
8 0 0 1 | 33 0 0 1 | 27 0 0 1 | 51 2 0 1 | 5 0 0 1 | 44 0 0 1
unmarked page of a reference work
1 1 0 0 | 2 2 0 0 | 3 3 0 0 | 6 0 0 1 | 24 6 0 1 | 41 12 0 1 | 19 5 0 1 | 33 8 0 1 | 4 4 0 0 | 3 3 0 0 | 7 2 0 0
unmarked note
20 0 0 1 | 2 0 0 1
unmarked remark
7 0 0 1
unmarked story after a menu
1 1 0 0 | 1 1 0 0 | 18 0 0 1 | 22 0 0 1 | 13 0 0 1
list of links
3 3 0 0 | 4 4 0 0 | 3 3 0 0 | 5 5 0 0 | 12 12 0 0 | 14 14 0 0 | 11 11 0 0 | 4 0 0 0 | 3 3 0 0
"""


def blocks(html: str) -> Iterator[tuple[str, int, int, int]]:
    """The page's text blocks in order: text, words, words in links, place.

    Inline elements and line breaks stay inside a block, all others part
    blocks. What is cut off at the page's end counts as ended there.
    """
    open_tags: list[tuple[str, int]] = []
    count: Counter[str] = Counter()
    pieces: list[str] = []
    linked, in_link, place, last = 0, False, UNKNOWN, 0

    def ended() -> Iterator[tuple[str, int, int, int]]:
        words = "".join(pieces).split()
        if words:
            yield " ".join(words), len(words), min(linked, len(words)), place
        pieces.clear()

    for token in _TOKENS.finditer(html):
        if token.start() > last:
            text = unescape(html[last : token.start()])
            pieces.append(text)
            linked += len(text.split()) if in_link else 0
        last = token.end()
        tag = (token["tag"] or "").lower()
        if tag in INLINE:
            in_link = not token["end"] if tag == "a" else in_link
            if tag == "br":
                pieces.append(" ")
        elif tag:
            yield from ended()
            linked = 0
            if token["end"]:
                while count[tag]:
                    closed, _ = open_tags.pop()
                    count[closed] -= 1
                    if closed == tag:
                        break
            elif tag not in EMPTY:
                while open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] == tag in SIBLINGS):
                    count[open_tags.pop()[0]] -= 1
                around = open_tags[-1][1] if open_tags else UNKNOWN
                open_tags.append((tag, _place(tag, token["attributes"], around)))
                count[tag] += 1
            place = open_tags[-1][1] if open_tags else UNKNOWN
    text = unescape(html[last:])
    pieces.append(text)
    linked += len(text.split()) if in_link else 0
    yield from ended()


def _place(tag: str, attributes: str, around: int) -> int:
    """Where the content of an element lies whose parent's content lies ``around``."""
    if around == BESIDE or tag in ("html", "body"):
        return around
    if tag in ASIDE or (tag == "header" and around != WITHIN):
        return BESIDE
    if attributes:
        words = {w.lower() for names in _NAMES.findall(attributes) for w in _NAME_WORDS.findall(" ".join(names))}
        article = not words.isdisjoint(ARTICLE_WORDS)
        if _HIDDEN.search(attributes) or (tag != "main" and not article and not words.isdisjoint(ASIDE_WORDS)):
            return BESIDE
        if "comment" in words or "comments" in words:
            return BESIDE
        if article:
            return WITHIN
    return WITHIN if tag in ("article", "main") else around


def features(words: np.ndarray, linked: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A row per block: place, then word count and link density of the block before, itself and the next."""
    density = linked / np.maximum(words, 1)
    around = [np.pad(values, 1)[shift : shift + len(values)] for shift in range(3) for values in (words, density)]
    return np.stack([place, *around], axis=1).astype(float)


def grow(rows: np.ndarray, labels: np.ndarray):
    """A decision tree: a label, or (column, limit, tree up to the limit, tree above it), split by Gini impurity."""
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, column, limit, low
    if best is None or labels.min() == labels.max():
        return int(labels.mean() >= 0.5)
    _, column, limit, low = best
    return column, limit, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@lru_cache(maxsize=1)
def block_tree():
    """The tree trained on ``LABELLED``."""
    pages = [np.array([b.split() for b in line.split("|")], int).T for line in LABELLED.strip().split("\n")[1::2]]
    return grow(np.concatenate([features(*p[:3]) for p in pages]), np.concatenate([p[3] for p in pages]))


def decide(tree, row: list[float]) -> int:
    """The tree's label for a row of features."""
    while isinstance(tree, tuple):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


def main_text(html: str | None) -> str:
    """The blocks of main text, one to a line."""
    found = list(blocks(html or ""))
    if not found:
        return ""
    texts, *numbers = zip(*found)
    tree = block_tree()
    rows = features(*map(np.array, numbers)).tolist()
    return "\n".join(text for text, row in zip(texts, rows) if decide(tree, row))


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in a column ``name``, which replaces one of that name.

    A NULL or empty page, or one without main text, gives an empty text. Each
    page is read whole and on its own, so rows that repeat do no harm.
    """

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return pages.withColumn(name, extracted(html))
