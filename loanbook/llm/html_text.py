"""Main text of web pages, block by block.

A page is cut into flat text blocks.  Each block is described by its word
count and link density, those of its neighbours, the kind of element that
holds it, and whether names in the markup hint at surroundings.  A decision
tree, trained on a small table of labelled blocks, tells article text from
menus, adverts and other surroundings.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|iframe|svg|textarea|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?>[^>\"']+|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset(("hr",))
MAIN = frozenset(("article", "main"))
AROUND = frozenset(("nav", "footer", "aside", "form", "menu", "head", "dialog"))
# Words in class, id and role that hint at surroundings.
AROUND_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer header login menu
    modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split())
# Names of reader comments, for which there is no element.
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
# Words that only say where a part of the page is; a name with any other word is about something else.
LAYOUT_NAMES = frozenset("""area bar block body bottom box container content group head inner item items left link links list outer panel posts
    right row section site slot stories text thread top unit wrap wrapper""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SURROUNDINGS, UNMARKED, ARTICLE = -1, 0, 1

# Labelled blocks: words and link density, the same of the block before and of the one after, kind of element, a name that
# hints at surroundings, article text or not.
LABELLED = (
    # Text, headings and single links of an article; lists of links in it; adverts and notices in it; a long text under a chance name.
    (60, 0.00, 5, 0.0, 80, 0.0, ARTICLE, 0, 1), (1, 0.00, 60, 0.0, 90, 0.0, ARTICLE, 0, 1), (7, 0.00, 0, 0.0, 40, 0.0, ARTICLE, 0, 1),
    (3, 1.00, 40, 0.0, 35, 0.1, ARTICLE, 0, 1), (25, 0.30, 2, 1.0, 1, 1.0, ARTICLE, 0, 1), (4, 0.00, 3, 0.0, 0, 0.0, ARTICLE, 0, 1),
    (9, 1.00, 70, 0.0, 3, 0.0, ARTICLE, 0, 1), (3, 0.00, 2, 1.0, 2, 1.0, ARTICLE, 0, 1), (12, 0.50, 9, 0.0, 44, 0.0, ARTICLE, 0, 1),
    (5, 1.00, 20, 0.0, 12, 0.0, ARTICLE, 0, 1), (6, 1.00, 8, 0.1, 90, 0.0, ARTICLE, 0, 1), (4, 1.00, 33, 0.0, 25, 0.0, ARTICLE, 0, 1),
    (4, 1.00, 80, 0.0, 3, 1.0, ARTICLE, 0, 0), (4, 1.00, 6, 1.0, 34, 0.0, ARTICLE, 0, 0), (5, 1.00, 3, 1.0, 90, 0.0, ARTICLE, 0, 0),
    (3, 1.00, 4, 1.0, 2, 1.0, ARTICLE, 0, 0), (9, 1.00, 60, 0.0, 8, 1.0, ARTICLE, 0, 0), (2, 1.00, 5, 1.0, 50, 0.0, ARTICLE, 0, 0),
    (25, 1.00, 30, 1.0, 28, 1.0, ARTICLE, 0, 0), (7, 0.00, 50, 0.0, 60, 0.0, ARTICLE, 1, 0), (40, 0.00, 55, 0.0, 70, 0.0, ARTICLE, 1, 0),
    (2, 1.00, 50, 0.0, 1, 1.0, ARTICLE, 1, 0), (160, 0.00, 70, 0.0, 80, 0.0, ARTICLE, 1, 1),
    # Menus, footers, side columns and comments.
    (1, 1.00, 0, 0.0, 1, 1.0, SURROUNDINGS, 0, 0), (2, 1.00, 1, 1.0, 1, 1.0, SURROUNDINGS, 1, 0), (9, 0.00, 1, 1.0, 8, 0.0, SURROUNDINGS, 0, 0),
    (45, 0.00, 60, 0.0, 50, 0.0, SURROUNDINGS, 1, 0), (12, 0.20, 70, 0.0, 0, 0.0, SURROUNDINGS, 0, 0), (80, 0.05, 9, 0.0, 30, 0.0, SURROUNDINGS, 0, 0),
    (160, 0.00, 70, 0.0, 80, 0.0, SURROUNDINGS, 0, 0), (7, 0.00, 0, 0.0, 40, 0.0, SURROUNDINGS, 0, 0),
    # Pages without an article element: long or enclosed text with few links belongs to the article.
    (55, 0.02, 8, 0.0, 70, 0.0, UNMARKED, 0, 1), (38, 0.10, 2, 1.0, 44, 0.0, UNMARKED, 0, 1), (22, 0.00, 30, 0.0, 3, 1.0, UNMARKED, 0, 1),
    (3, 0.00, 1, 1.0, 40, 0.0, UNMARKED, 0, 1), (3, 0.00, 40, 0.0, 50, 0.0, UNMARKED, 0, 1), (1, 0.00, 30, 0.0, 35, 0.0, UNMARKED, 0, 1),
    (8, 0.00, 2, 0.5, 48, 0.0, UNMARKED, 0, 1), (5, 0.00, 42, 0.0, 51, 0.0, UNMARKED, 0, 1), (120, 0.15, 0, 0.0, 0, 0.0, UNMARKED, 0, 1),
    (1, 1.00, 1, 1.0, 2, 1.0, UNMARKED, 0, 0), (3, 0.00, 1, 1.0, 2, 1.0, UNMARKED, 0, 0), (30, 0.90, 2, 1.0, 4, 1.0, UNMARKED, 0, 0),
    (6, 0.00, 4, 0.0, 3, 0.0, UNMARKED, 0, 0), (2, 1.00, 50, 0.0, 2, 1.0, UNMARKED, 0, 0), (14, 0.70, 60, 0.0, 9, 0.8, UNMARKED, 0, 0),
    (4, 0.00, 55, 0.0, 0, 0.0, UNMARKED, 0, 0), (7, 0.60, 3, 1.0, 40, 0.0, UNMARKED, 0, 0), (90, 0.95, 40, 0.9, 60, 0.0, UNMARKED, 0, 0),
    (55, 0.90, 8, 0.0, 70, 0.0, UNMARKED, 0, 0), (1, 1.00, 0, 0.0, 8, 0.0, UNMARKED, 0, 0), (3, 1.00, 0, 0.0, 8, 0.0, UNMARKED, 1, 0),
    (4, 1.00, 60, 0.0, 0, 0.0, UNMARKED, 0, 0), (3, 1.00, 20, 0.0, 30, 0.0, ARTICLE, 1, 0), (45, 0.00, 3, 1.0, 8, 0.0, UNMARKED, 1, 0), (8, 0.00, 2, 1.0, 48, 0.0, UNMARKED, 1, 0),
)


@dataclass(frozen=True)
class Node:
    """Goes left if the feature is at most the limit; a leaf has no feature and answers ``value``."""

    value: bool
    feature: int | None = None
    limit: float = 0.0
    left: "Node | None" = None
    right: "Node | None" = None


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Node:
    """A decision tree by least Gini impurity; ties go to the first feature and the lowest limit."""
    value = bool(y.mean() >= 0.5)
    if depth == 0 or y.min() == y.max():
        return Node(value)
    best = None
    for feature in range(x.shape[1]):
        levels = np.unique(x[:, feature])
        for limit in (levels[1:] + levels[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(limit), low)
    if best is None:
        return Node(value)
    _, feature, limit, low = best
    return Node(value, feature, limit, grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1))


def train(labelled=LABELLED) -> Node:
    table = np.array(labelled, float)
    return grow(table[:, :-1], table[:, -1])


def is_article(node: Node, features: tuple) -> bool:
    while node.feature is not None:
        node = node.left if features[node.feature] <= node.limit else node.right
    return node.value


def name_words(tag: str, attributes: str) -> set:
    """Surroundings and comment words of an element's names.

    A name counts only if all its other words are about layout:
    ``comment-body`` does, ``post-header`` and an anchor like
    ``related-work`` do not.
    """
    found = set()
    if attributes and tag not in HEADINGS:
        for value in NAMES.findall(attributes):
            for name in value.strip("\"'").lower().split():
                words = set(re.findall(r"[a-z]+", name))
                marked = words & (AROUND_NAMES | COMMENT_NAMES)
                if marked and words <= marked | LAYOUT_NAMES:
                    found |= marked
    return found


def kind_of(tag: str, attributes: str, outer: tuple[int, int]) -> tuple[int, int]:
    """Kind of an element's content, and whether a name hints at surroundings; both pass from outer to inner elements.

    Surroundings and reader comments stay what they are, whatever elements they contain.
    """
    kind, named = outer
    if tag in ("body", "html"):
        return outer
    words = name_words(tag, attributes)
    if kind == SURROUNDINGS or tag in AROUND or words & COMMENT_NAMES or tag == "header" and kind != ARTICLE:
        return SURROUNDINGS, named
    if kind == ARTICLE:
        words.discard("header")
    return ARTICLE if tag in MAIN else kind, int(bool(named or words))


def blocks(page: str) -> list[tuple[str, int, float, tuple[int, int]]]:
    """Text, word count, link density and kind of every block that has text, in page order."""
    found, text, linked = [], [], []
    open_tags, counts, kind, in_link = [], {}, (UNMARKED, 0), False

    def finish():
        joined = " ".join("".join(text).split())
        if joined:
            n = joined.count(" ") + 1
            found.append((joined, n, min(1.0, len(" ".join(linked).split()) / n), kind))
        text.clear()
        linked.clear()

    def add(piece: str):
        if piece:
            piece = html.unescape(piece)
            text.append(piece)
            if in_link:
                linked.append(piece)

    def close(tag: str):
        nonlocal kind
        while open_tags:
            name, kind = open_tags.pop()
            counts[name] -= 1
            if name == tag:
                return

    at = 0
    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["end"]
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            finish()
            if m["end"]:
                if counts.get(tag):
                    close(tag)
            elif tag not in VOID:
                if open_tags and open_tags[-1][0] == "p":
                    close("p")
                open_tags.append((tag, kind))
                counts[tag] = counts.get(tag, 0) + 1
                kind = kind_of(tag, m["attributes"], kind)
    add(page[at:])
    finish()
    return found


def extract(page: str | None, tree: Node) -> str:
    """Article blocks of a page, joined by single spaces."""
    found = blocks(page or "")
    around = [(0, 0.0), *((n, density) for _, n, density, _ in found), (0, 0.0)]
    kept = [text for i, (text, n, density, kind) in enumerate(found)
            if is_article(tree, (n, density, *around[i], *around[i + 2], *kind))]
    return " ".join(kept)


def main_text(page: Column) -> Column:
    """The article text of an HTML column; empty for null, empty and article-free pages."""
    tree = train()

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([extract(p, tree) for p in pages], dtype=object)

    return texts(page)
