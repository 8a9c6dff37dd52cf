"""Main text of web pages by belief propagation on the tree of their blocks.

Each block is content or not. Its tag, its attributes and its text speak for one or the other,
and potentials between parent and child make neighbours agree or let an article begin or a
reader's comment interrupt it. Sum-product messages upward and downward give every block its
marginal probability. The weights are trained on labelled pages by gradient ascent on the
likelihood, with the same messages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.page_blocks import Block, page_blocks
from tablewright.llm.page_samples import labelled_pages

TAGS = [
    {"article", "main"}, {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl", "menu"},
    {"li", "dt", "dd"}, {"table", "tbody", "thead", "tr", "td", "th"}, {"div", "section"}, {"nav"}, {"header"}, {"footer"},
    {"aside"}, {"form", "button", "select", "option", "label", "fieldset", "textarea"}, {"html", "body"}, {"head", "title"},
    {"figure", "figcaption"}, {"dialog"}, {""},
]
#: Words in class, id and role attributes that tell what a block is for.
MARKS = [
    "article|content|post|entry|story|body|text|main", "nav|navbar|navigation|menu|breadcrumbs?|toc|pagination|tabs",
    "footer|copyright|legal|colophon|contentinfo", "header|masthead|logo|site|topbar", "side|sidebar|related|widget|recommended|more|complementary",
    "ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|outbrain|taboola", "cookies?|consent|gdpr|notice|alert|popup|modal|overlay|paywall",
    "comments?|repl(?:y|ies)|disqus|respond|discussion", "share|social|follow|newsletter|subscribe|signup|login|search",
]
MARK = [re.compile(rf"(?<![a-z])(?:{words})(?![a-z])") for words in MARKS]
#: The values of these attributes; other quoted values match as a whole, so that nothing within them does.
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))|"[^"]*"|'[^']*'""", re.I)
CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")
HIDDEN = re.compile(r"\bhidden\b|display:\s*none|aria-hidden\s*=\s*.true", re.I)
#: Kinds of child block, each with potentials of its own: with text, without, marked as another part.
KINDS = 3


@cache
def _tag(tag: str) -> int:
    return next((i for i, tags in enumerate(TAGS) if tag in tags), len(TAGS))


@cache
def _named(names: str) -> tuple[int, ...]:
    names = CAPITAL.sub("-", names).lower()
    return tuple(i for i, mark in enumerate(MARK) if mark.search(names))


def _marks(attributes: str) -> tuple[int, ...]:
    names = " ".join(filter(None, map("".join, NAMES.findall(attributes))))
    return _named(names) + (len(MARK),) * bool(HIDDEN.search(attributes))


N_TAGS, N_MARKS = len(TAGS) + 1, len(MARKS) + 1
N_FEATURES = N_TAGS + N_MARKS + 6


class Forest:
    """The blocks of many pages as arrays, with their features."""

    def __init__(self, pages: list[list[Block]]):
        starts = np.cumsum([0, *(len(p) for p in pages)])
        blocks = [b for page in pages for b in page]
        self.parent = np.array([b.parent for b in blocks]) + np.repeat(starts[:-1], np.diff(starts))
        self.depth = np.array([b.depth for b in blocks])
        self.starts = starts
        own = np.array([(sum(map(len, b.runs)), b.linked, sum(r.count(" ") + 1 for r in b.runs), sum(r.count(".") + r.count(",") for r in b.runs)) for b in blocks], float)
        size, linked, words, stops = own.T
        x = np.zeros((len(blocks), N_FEATURES))
        x[np.arange(len(blocks)), [_tag(b.tag) for b in blocks]] = 1
        for i, block in enumerate(blocks):
            if block.attributes:
                for mark in _marks(block.attributes):
                    x[i, N_TAGS + mark] = 1
        some = size > 0
        x[:, N_TAGS + N_MARKS :] = np.stack([np.ones(len(x)), some, np.log1p(words) / 4, some * linked / np.maximum(1, size), np.minimum(1, 4 * stops / np.maximum(1, words)), some * (words < 4)], axis=1)
        self.x = x
        marked = x[:, N_TAGS + 1 : N_TAGS + N_MARKS].any(axis=1) | x[:, 7:12].any(axis=1)
        self.kind = np.where(marked, 2, np.where(some, 0, 1))
        self.levels = [np.flatnonzero(self.depth == d) for d in range(1, self.depth.max(initial=0) + 1)]


class ContentModel:
    """Weights of the features, and of each pair of parent's and child's state by kind of child."""

    def __init__(self) -> None:
        self.weights = np.zeros(N_FEATURES)
        self.pairs = np.zeros((KINDS, 2, 2))

    def beliefs(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of each block's states, and of its parent's and its own together."""
        local = np.zeros((len(forest.x), 2))
        local[:, 1] = forest.x @ self.weights
        pair = self.pairs[forest.kind]
        up = local.copy()
        sent = np.zeros_like(local)
        for level in reversed(forest.levels):
            both = pair[level] + up[level, None, :]
            sent[level] = np.logaddexp(both[:, :, 0], both[:, :, 1])
            np.add.at(up, forest.parent[level], sent[level])
        full = up.copy()
        together = np.zeros((len(local), 2, 2))
        for level in forest.levels:
            from_parent = full[forest.parent[level]] - sent[level]
            both = pair[level] + from_parent[:, :, None]
            full[level] = up[level] + np.logaddexp(both[:, 0], both[:, 1])
            both = both + up[level, None, :]
            both -= both.max(axis=(1, 2), keepdims=True)
            together[level] = np.exp(both) / np.exp(both).sum(axis=(1, 2), keepdims=True)
        full -= full.max(axis=1, keepdims=True)
        return np.exp(full) / np.exp(full).sum(axis=1, keepdims=True), together

    def fit(self, forest: Forest, y: np.ndarray, steps: int = 150) -> ContentModel:
        """Adam on the log-likelihood of labelled blocks, with a small penalty on the weights."""
        child = forest.depth > 0
        truth = np.zeros((len(y), 2, 2))
        truth[np.flatnonzero(child), y[forest.parent[child]], y[child]] = 1
        size = len(forest.starts) - 1
        theta = [self.weights, self.pairs]
        first, second = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta]
        for step in range(1, steps + 1):
            own, together = self.beliefs(forest)
            rest = truth - together * child[:, None, None]
            slopes = [forest.x.T @ (y - own[:, 1]), np.stack([rest[forest.kind == k].sum(axis=0) for k in range(KINDS)])]
            for t, slope, a, b in zip(theta, slopes, first, second, strict=True):
                slope = slope / size - 0.001 * t
                a += 0.1 * (slope - a)
                b += 0.01 * (slope * slope - b)
                t += 0.1 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
        return self


def labels(blocks: list[Block]) -> list[int]:
    """The ``data-content`` labels of a page's blocks; children take their parents'."""
    found: list[int] = []
    for block in blocks:
        own = re.search(r'data-content="([01])"', block.attributes)
        found.append(int(own[1]) if own else found[block.parent] if found else 0)
    return found


def content_model(pages: list[str] | None = None) -> ContentModel:
    """Train on labelled pages, by default on those of ``labelled_pages``."""
    parsed = [page_blocks(html)[0] for html in pages or labelled_pages()]
    return ContentModel().fit(Forest(parsed), np.array([y for blocks in parsed for y in labels(blocks)]))


def main_texts(model: ContentModel, pages: list[str]) -> list[str]:
    """The text of each page's content blocks in page order, joined by single spaces."""
    parsed = [page_blocks(html) for html in pages]
    forest = Forest([blocks for blocks, _ in parsed])
    content = model.beliefs(forest)[0][:, 1] > 0.5
    return [" ".join([blocks[b].runs[r] for b, r in order if content[start + b]]) for (blocks, order), start in zip(parsed, forest.starts, strict=False)]


def extract_main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    Null and empty pages give an empty text. Rows that repeat are handled each for itself, and
    other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or content_model())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = batch.slice(at, 200)
                texts = main_texts(shared.value, [html or "" for html in rows["html"].to_pylist()])
                yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kept = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html")
    return kept.mapInArrow(extract, "page_id long, url string, text string")
