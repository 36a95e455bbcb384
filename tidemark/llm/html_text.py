"""The main text of web pages.

Boosted trees judge every block element of a page by its subtree's density of text
and links, its attributes, depth and siblings: does it belong to the article? The
choices are then made for the whole tree at once, as likely as they can be without
contradiction: what lies in a discarded part of the article is discarded too. The
trees are fitted to labelled pages that ``training_pages`` makes up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.boosting import BoostedTrees
from tidemark.llm.html_training import LABEL, training_pages
from tidemark.sources.tables import read_table

_BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_TEXTLESS = set("""script style noscript template head title button select option textarea svg iframe object canvas
audio video""".split())
# An opening tag ends open elements of these kinds, up to the nearest list or table.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}}
_LIMITS = {"ul", "ol", "dl", "table", "article", "section", "div", "body"}

_KINDS = [{"article", "main"}, {"nav", "menu"}, {"footer"}, {"header"}, {"aside", "dialog"}, {"form", "fieldset"},
          {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "dt", "dd"}, {"ul", "ol", "dl"},
          {"table", "tbody", "tr", "td", "th"}, {"div", "section"}, {"body", "html"}]
_GOOD = re.compile("article|content|entry|main|story|post|text|body|prose|page")
_BAD = re.compile(r"""nav|menu|foot|header|masthead|side|widget|related|promo|sponsor|banner|cookie|consent|notice|alert|
    comment|respon|discuss|share|social|subscri|newsletter|login|search|breadcrumb|copyright|legal|popup|modal|
    (?<![a-z])ads?(?![a-z])|advert""", re.VERBOSE)


class Node:
    """An element; ``parts`` has its texts and elements in order."""

    __slots__ = ("tag", "names", "parent", "parts", "depth", "label")

    def __init__(self, tag: str, names: str, parent: Node | None, label: str | None = None):
        self.tag, self.names, self.parent, self.parts = tag, names, parent, []
        self.depth = parent.depth + 1 if parent else 0
        self.label = label if label is not None else parent and parent.label


class PageParser(HTMLParser):
    """Builds the tree of a page, however badly it is nested or cut off."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", "", None)

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS:
            self._end({"p"}, _LIMITS)
        if tag in _ENDS:
            self._end(_ENDS[tag], _LIMITS - {"div", "section", "article"})
        given = dict(attrs)
        names = " ".join(filter(None, (given.get(k) for k in ("class", "id", "role", "itemprop")))).lower()
        node = Node(tag, names, self.at, given.get(LABEL))
        self.at.parts.append(node)
        if tag not in _VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag not in _BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._end({tag}, set())

    def handle_data(self, data):
        self.at.parts.append(data)

    def _end(self, tags: set[str], limits: set[str]) -> None:
        """Close the nearest open element with one of ``tags``, unless one of ``limits`` comes first."""
        node = self.at
        while node.parent and node.tag not in tags and node.tag not in limits:
            node = node.parent
        if node.parent and node.tag in tags:
            self.at = node.parent


def parse(html: str | None) -> Node:
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    return parser.root


def _blocks(root: Node) -> tuple[list[Node], list[int], np.ndarray]:
    """Block elements in page order, their parents' positions, and features."""
    nodes: list[Node] = []
    parents: list[int] = []
    sums: list[list[float]] = []  # characters, in links, sentence ends, commas, elements, paragraphs; own characters
    stack = [(root, -1, False)]
    while stack:
        node, above, linked = stack.pop()
        if node.tag in _TEXTLESS:
            continue
        if node.tag in _BLOCKS:
            nodes.append(node)
            parents.append(above)
            sums.append([0, 0, 0, 0, 1, node.tag == "p", 0])
            above = len(nodes) - 1
        else:
            sums[above][4] += 1
            linked |= node.tag == "a"
        for part in node.parts:
            if isinstance(part, str):
                n, own = len(part.strip()), sums[above]
                own[0] += n
                own[1] += n * linked
                own[2] += part.count(". ") + part.count(".\n") + part.rstrip().endswith((".", "!", "?"))
                own[3] += part.count(",")
                own[6] += n
        stack += [(p, above, linked) for p in reversed(node.parts) if isinstance(p, Node)]
    total = np.array(sums, float)
    for k in range(len(nodes) - 1, 0, -1):
        total[parents[k], :6] += total[k, :6]
    siblings, before = np.zeros(len(nodes)), np.zeros(len(nodes))
    good, bad = np.zeros((2, len(nodes))), np.zeros((2, len(nodes)))
    kinds, above_kinds = np.zeros((len(nodes), len(_KINDS))), np.zeros((len(nodes), len(_KINDS)))
    for k, node in enumerate(nodes):
        up = parents[k]
        if up >= 0:
            before[k] = siblings[up]
            siblings[up] += 1
            good[1, k], bad[1, k] = good[:, up].max(), bad[:, up].max()
            above_kinds[k] = np.maximum(kinds[up], above_kinds[up])
        good[0, k], bad[0, k] = bool(_GOOD.search(node.names)), bool(_BAD.search(node.names))
        kinds[k] = [node.tag in kind for kind in _KINDS]
    up = np.maximum(0, parents)
    chars = np.maximum(1, total[:, 0])
    features = np.column_stack([
        np.log1p(total[:, 0]), total[:, 1] / chars, total[:, 2] / chars, total[:, 3] / chars, total[:, 4] / chars,
        total[:, 5], np.log1p(total[:, 6]), total[:, 0] / max(1, total[0, 0]), total[:, 0] / chars[up],
        [n.depth for n in nodes], siblings[up], before, *good, *bad, kinds, above_kinds[:, :7]])
    return nodes, parents, features


def _decode(parents: list[int], chance: np.ndarray) -> np.ndarray:
    """The likeliest choice of article elements in which a discarded part of the
    article holds none. A node is above the article, in it, or in a discarded part."""
    keep, drop = np.log(np.clip(chance, 1e-6, 1)), np.log(np.clip(1 - chance, 1e-6, 1))
    n = len(parents)
    inside, gone, above = keep.copy(), drop.copy(), drop.copy()
    for k in range(n - 1, 0, -1):
        up = parents[k]
        inside[up] += max(inside[k], gone[k])
        gone[up] += gone[k]
        above[up] += max(above[k], inside[k])
    state = np.zeros(n, int)  # 0 above, 1 inside, 2 discarded
    for k in range(n):
        over = state[parents[k]] if k else 0
        if over == 0:
            state[k] = int(inside[k] > above[k])
        else:
            state[k] = 1 if over == 1 and inside[k] >= gone[k] else 2
    return state == 1


def _text(root: Node, chosen: set[int]) -> str:
    """Texts of the chosen block elements, a line each."""
    lines: list[list[str]] = [[]]

    def walk(node: Node, wanted: bool) -> None:
        stack: list = [(node, wanted)]
        while stack:
            part, wanted = stack.pop()
            if part is None:
                lines.append([])
            elif isinstance(part, str):
                if wanted:
                    lines[-1].append(part)
            elif part.tag == "br":
                lines[-1].append(" ")
            elif part.tag not in _TEXTLESS:
                block = part.tag in _BLOCKS
                wanted = id(part) in chosen if block else wanted
                edge = [(None, False)] if block else []
                stack += edge + [(p, wanted) for p in reversed(part.parts)] + edge

    walk(root, False)
    texts = (" ".join("".join(line).split()) for line in lines)
    return "\n".join(t for t in texts if t)


@lru_cache(maxsize=1)
def trained() -> BoostedTrees:
    """The trees, fitted to made-up pages: a few seconds."""
    x, y = [], []
    for html in training_pages():
        nodes, _, features = _blocks(parse(html))
        x.append(features)
        y += [n.label == "1" for n in nodes]
    return BoostedTrees().fit(np.concatenate(x), np.array(y, float))


def main_texts(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """The main text of each page: its blocks in page order, a line each, with
    white space inside them made one blank. Empty if there is none."""
    roots = [parse(html) for html in pages]
    found = [_blocks(root) for root in roots]
    chance = trees.probability(np.concatenate([f for _, _, f in found])) if found else np.zeros(0)
    texts, at = [], 0
    for root, (nodes, parents, _) in zip(roots, found):
        chosen = _decode(parents, chance[at:at + len(nodes)])
        at += len(nodes)
        texts.append(_text(root, {id(n) for n, c in zip(nodes, chosen) if c}))
    return texts


def extract_main_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_column`` in a column ``into`` (which
    is replaced if there). Null and empty pages give an empty text."""
    trees = pages.sparkSession.sparkContext.broadcast(trained())

    @F.pandas_udf("string")
    def run(html: pd.Series) -> pd.Series:
        return pd.Series([t for k in range(0, len(html), 200) for t in main_texts(list(html[k:k + 200]), trees.value)],
                         dtype=object)

    return pages.withColumn(into, run(F.col(html_column)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
