"""Main text of web pages from a tree-structured graphical model.

Every element of a page is a node that is content or not.  What an element
is called and holds sets its own potential, and each pair of parent and child
has one too.  Sum-product messages pass from the leaves to the root and back
and give every node its exact marginal.  The weights are trained on labelled
pages, by the difference between labels and marginals.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.labelled_pages import labelled_pages
from quayside.sources.tables import read_table

#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements that stand in a line of text; all others begin and end a block.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
                    "time tt u var wbr img".split())

#: Elements whose text is never shown as text.
_SILENT = frozenset("head title script style noscript template svg iframe object select textarea button".split())

#: An open element of the second kind ends where one of the first kind starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}, "button": {"button"}}
_SCOPES = frozenset("ul ol dl table div article section main aside nav header footer form blockquote body td th li".split())

#: Elements that may stand in the head; any other one ends it.
_HEAD = frozenset("base link meta noscript script style template title".split())

_SPACE = re.compile(r"\s+")
_LABEL = "data-label"


class Page(NamedTuple):
    """Elements in page order: parent, names that describe it, label if given; and the text pieces (element, text or None for a break)."""

    parent: list[int]
    names: list[list[str]]
    label: list[int]
    pieces: list[tuple[int, str | None]]


class _Reader(HTMLParser):
    """Builds a page; each open element is kept with its node, its tag and whether its text is silent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([-1], [["tag=#page"]], [0], [])
        self.open = [(0, "#page", False)]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.open[-1][1] == "head" and tag not in _HEAD:
            self.open.pop()
        if tag not in _INLINE and tag not in _VOID:
            self._end({"p"}, _SCOPES)
        if tag in _ENDS:
            self._end(_ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        given = dict(attributes)
        parent = self.open[-1][0]
        if tag not in _INLINE:
            self.page.pieces.append((parent, None))
        if tag in _VOID:
            return
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(
            given.get(k) or "" for k in ("class", "id", "role", "itemprop"))).lower())
        node = len(self.page.parent)
        self.page.parent.append(parent)
        self.page.names.append([f"tag={tag}", *(f"word={w}" for w in dict.fromkeys(words))])
        self.page.label.append(int(given[_LABEL] == "main") if given.get(_LABEL) else self.page.label[parent])
        self.open.append((node, tag, self.open[-1][2] or tag in _SILENT))

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, frozenset() if tag in _SCOPES else _SCOPES)
        if tag not in _INLINE:
            self.page.pieces.append((self.open[-1][0], None))

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.page.pieces.append((self.open[-1][0], data))

    def _end(self, tags: set[str], scope: frozenset[str] | set[str]) -> None:
        """Close the innermost open element of ``tags`` with all inside it, unless one of ``scope`` stands between."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][1] in tags:
                del self.open[k:]
                return
            if self.open[k][1] in scope:
                return


def read_page(html: str | None) -> Page:
    """Elements and text of a page; unclosed and misplaced tags are mended as browsers do in the common cases."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    page = reader.page
    size, linked = [0] * len(page.parent), [0] * len(page.parent)
    for node, text in page.pieces:
        length = len(text.split()) if text else 0
        size[node] += length
        linked[node] += length if "tag=a" in page.names[node] else 0
    for node in range(len(page.parent) - 1, 0, -1):
        size[page.parent[node]] += size[node]
        linked[page.parent[node]] += linked[node]
    paragraphs = [0] * len(page.parent)
    for node, names in enumerate(page.names):
        if names[0] == "tag=p":
            paragraphs[page.parent[node]] += 1
    for node, names in enumerate(page.names):
        names += [f"links={4 * linked[node] // max(size[node], 1)}", f"{names[0]} paragraphs={min(paragraphs[node], 2)}"]
    return page


class Model(NamedTuple):
    """Weights of the names for content, and log potentials of a child's state (second) given its parent's."""

    weights: dict[str, float]
    pair: np.ndarray


def marginals(parent: np.ndarray, own: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of content for each node, and of each pair of states of parent and child.

    ``own`` is a node's log potential for content against none.  Parents
    stand before their children; several pages may be joined, each root with
    parent -1.  Nodes of one depth pass their messages together.
    """
    depth = np.zeros(len(parent), np.int64)
    for node, above in enumerate(parent.tolist()):
        if above >= 0:
            depth[node] = depth[above] + 1
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 1)))
    up = np.stack([np.zeros(len(own)), own], 1)
    message = np.zeros((len(own), 2))
    for level in reversed(levels[1:]):
        message[level] = np.logaddexp(up[level, :1] + pair[:, 0], up[level, 1:] + pair[:, 1])
        np.add.at(up, parent[level], message[level])
    belief = up.copy()
    joint = np.zeros((len(own), 2, 2))
    for level in levels[1:]:
        rest = belief[parent[level]] - message[level]
        both = rest[:, :, None] + pair + up[level][:, None, :]
        belief[level] = np.logaddexp(both[:, 0], both[:, 1])
        both = np.exp(both - both.max((1, 2), keepdims=True))
        joint[level] = both / both.sum((1, 2), keepdims=True)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), joint


def fit_pages(pages: list[str], steps: int = 300, rate: float = 0.5, decay: float = 0.002) -> Model:
    """Train on pages whose elements carry ``data-label="main"`` or ``"other"``; children inherit the label."""
    read = [read_page(html) for html in pages]
    parent, start = [], 0
    for page in read:
        parent += [p + start if p >= 0 else -1 for p in page.parent]
        start += len(page.parent)
    parent, label = np.array(parent), np.array([y for page in read for y in page.label])
    names = [n for page in read for n in page.names]
    place = {n: k for k, n in enumerate(sorted({n for one in names for n in one}))}
    row = np.repeat(np.arange(len(names)), [len(n) for n in names])
    column = np.array([place[n] for one in names for n in one])
    child = np.flatnonzero(parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[parent[child]], label[child]), 1)
    weights, pair = np.zeros(len(place)), np.zeros((2, 2))
    counts = np.bincount(column, minlength=len(place))
    for _ in range(steps):
        chance, joint = marginals(parent, np.bincount(row, weights[column], len(names)), pair)
        slope = np.bincount(column, (label - chance)[row], len(place))
        weights += rate * (slope / np.sqrt(counts + 1) - decay * weights)
        pair += rate * ((seen - joint.sum(0)) / len(child) - decay * pair)
    return Model({n: float(weights[k]) for n, k in place.items()}, pair)


def main_texts(pages: list[str | None], model: Model) -> list[str]:
    """Text of the content blocks of each page, one block a line; white space inside a block becomes one space."""
    read = [read_page(html) for html in pages]
    sizes = [len(page.parent) for page in read]
    starts = np.cumsum([0, *sizes])
    parent = np.array([p + s if p >= 0 else -1 for page, s in zip(read, starts, strict=False) for p in page.parent], np.int64)
    own = np.array([sum(model.weights.get(n, 0.0) for n in names) for page in read for names in page.names])
    content = marginals(parent, own, model.pair)[0] >= 0.5 if len(own) else own
    texts = []
    for page, first in zip(read, starts, strict=False):
        blocks, block = [], []
        for node, text in [*page.pieces, (0, None)]:
            if text is not None:
                block += [text] if content[first + node] else []
            elif block:
                blocks.append(_SPACE.sub(" ", "".join(block)).strip())
                block = []
        texts.append("\n".join(b for b in blocks if b))
    return texts


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """The main text of each page, as ``page_id, url, text, n_chars``.

    A NULL or empty ``html`` gives an empty text.  ``labelled`` replaces the
    labelled pages that come with the library.  Every input row gives one row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(fit_pages(labelled or labelled_pages()))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return (rows.mapInArrow(_extract(shared), "page_id bigint, url string, text string")
            .withColumn("n_chars", F.length("text").cast("bigint")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def _extract(shared) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 64):
                batch = whole.slice(first, 64)
                texts = main_texts(batch["html"].to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    return scan
