"""Main text of web pages by a linear-chain conditional random field over their blocks.

A page is read as the sequence of its leaf blocks: stretches of text between
block-level tags.  Each has features from the tags, classes and ids around it
and from its text; neighbouring blocks influence each other.  The model is
trained on labelled pages and the best labelling is found by Viterbi.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements without readable text, tags with quoted attributes, other markup, text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">]++)*+)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
_CLOSED = re.compile(r"</[a-z]+\s*>\Z", re.I)
# The same groups for what follows the last tag.
_REST = re.compile(
    r"<!--.*|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*|(?!)()()()|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[^\W\d_]+")

BLOCKS = {"address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure",
          "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend", "li", "main", "nav", "ol", "option",
          "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "title", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


@dataclass
class Block:
    """A leaf block: its text, the names around it and the share of its characters inside links."""

    text: str
    names: frozenset[str]
    tag: str
    links: float


def _tokens(page: str) -> Iterator[re.Match]:
    """Markup and text in order.

    No tag can end after the last ``>``, so what follows is read without looking for one from every ``<`` to the end.
    """
    last, end = page.rfind(">") + 1, 0
    for m in _TOKEN.finditer(page, 0, last):
        end = m.end()
        if end == last and (m[0].startswith("<!--") and not m[0].endswith("-->") or m[1] and not _CLOSED.search(m[0])):
            return  # a comment or script that never ends
        yield m
    yield from _REST.finditer(page, last)


def page_blocks(page: str) -> list[Block]:
    """The page's leaf blocks in order, with character references decoded and white space made single."""
    out: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = []
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            own = next((t for t, _ in reversed(stack) if t in BLOCKS), "")
            out.append(Block(text, stack[-1][1] if stack else frozenset(), own, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for m in _tokens(page):
        if m[5]:
            parts.append(m[5])
            if any(t == "a" for t, _ in stack[-3:]):
                linked += len(m[5])
        elif m[3]:
            tag = m[3].lower()
            if tag in BLOCKS:
                close()
            elif tag == "br":
                parts.append(" ")
            if m[2]:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if depth is not None:
                    del stack[depth:]
            elif tag not in VOID:
                if tag in BLOCKS:
                    # A new block ends an open paragraph, and inline tags left open in it.
                    depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in BLOCKS), None)
                    if depth is not None and stack[depth][0] == "p":
                        del stack[depth:]
                names = {f"in:{tag}"} | {f"name:{p.lower()}" for a in _NAMES.findall(m[4]) for p in _PART.findall("".join(a))} if m[4] else {f"in:{tag}"}
                stack.append((tag, (stack[-1][1] if stack else frozenset()) | names))
    close()
    return out


def block_features(block: Block) -> list[str]:
    """What the model sees of a block."""
    words = block.text.count(" ") + 1
    return ["any", f"tag:{block.tag}", f"words:{min(6, words.bit_length())}", f"links:{round(2 * block.links)}",
            f"stop:{block.text[-1] in '.!?…:;'}", *block.names]


@dataclass
class PageModel:
    """Weights of every feature for boilerplate and main text, and of each step between them."""

    weights: dict[str, tuple[float, float]]
    steps: np.ndarray

    def main_blocks(self, blocks: Sequence[Block]) -> list[bool]:
        """The likeliest labelling of a page's blocks (Viterbi)."""
        (aa, ab), (ba, bb) = self.steps.tolist()
        a = b = 0.0
        back = []
        for i, block in enumerate(blocks):
            ea = eb = 0.0
            for f in block_features(block):
                w = self.weights.get(f)
                if w:
                    ea += w[0]
                    eb += w[1]
            if i:
                from_b = (b + ba > a + aa, b + bb > a + ab)
                a, b = max(a + aa, b + ba) + ea, max(a + ab, b + bb) + eb
                back.append(from_b)
            else:
                a, b = ea, eb
        now, out = b > a, []
        for from_b in reversed(back):
            out.append(now)
            now = from_b[now]
        return [*reversed([*out, now])] if blocks else []

    def text(self, page: str) -> str:
        blocks = page_blocks(page)
        return "\n\n".join(b.text for b, main in zip(blocks, self.main_blocks(blocks), strict=True) if main)


def train(pages: Sequence[tuple[Sequence[Block], Sequence[bool]]], rounds: int = 200, rate: float = 0.1, pull: float = 0.002) -> PageModel:
    """Fit the field to labelled pages by gradient ascent on their likelihood.

    Features of fewer than three blocks are left out.  All pages go forwards and backwards at once.
    """
    features = [[block_features(b) for b in blocks] for blocks, _ in pages]
    counts = Counter(f for page in features for block in page for f in block)
    index = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= 3))}
    size, longest = len(pages), max(len(p) for p in features)
    where = np.array([(p, i, index[f]) for p, page in enumerate(features) for i, block in enumerate(page) for f in block if f in index])
    cell = where[:, 0] * longest + where[:, 1]
    there = np.arange(longest) < np.array([len(p) for p in features])[:, None]
    truth = np.zeros((size, longest), np.int64)
    for p, (_, labels) in enumerate(pages):
        truth[p, :len(labels)] = labels
    wanted = np.eye(2)[truth] * there[..., None]
    pairs = there[:, 1:]
    wanted_steps = np.einsum("pia,pib->ab", wanted[:, :-1] * pairs[..., None], wanted[:, 1:])
    w, steps = np.zeros((len(index), 2)), np.zeros((2, 2))
    seen = [np.zeros_like(w), np.zeros_like(steps)]
    for _ in range(rounds):
        emit = np.stack([np.bincount(cell, w[where[:, 2], k], size * longest) for k in (0, 1)], 1).reshape(size, longest, 2)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for i in range(1, longest):
            ahead[:, i] = np.where(there[:, i, None], np.logaddexp(*np.moveaxis(ahead[:, i - 1, :, None] + steps, 1, 0)) + emit[:, i], ahead[:, i - 1])
        for i in range(longest - 2, -1, -1):
            behind[:, i] = np.where(there[:, i + 1, None], np.logaddexp(*np.moveaxis(steps + (emit + behind)[:, i + 1, None], 2, 0)), 0)
        total = np.logaddexp(*ahead[:, -1].T)
        chance = np.exp(ahead + behind - total[:, None, None]) * there[..., None]
        both = np.exp(ahead[:, :-1, :, None] + steps + (emit + behind)[:, 1:, None] - total[:, None, None, None]) * pairs[..., None, None]
        miss = (wanted - chance).reshape(-1, 2)
        slope = [np.stack([np.bincount(where[:, 2], miss[cell, k], len(index)) for k in (0, 1)], 1) / size - pull * w,
                 (wanted_steps - both.sum((0, 1))) / size - pull * steps]
        for x, g, s in zip((w, steps), slope, seen, strict=True):
            s += g * g
            x += rate * g / np.sqrt(s + 1e-8)
    return PageModel({f: (float(w[i, 0]), float(w[i, 1])) for f, i in index.items()}, steps)


def extract_text(pages: DataFrame, model: PageModel, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every whole page.

    ``text`` joins the main blocks in page order by an empty line; it is empty for a null or empty
    page and for one without main text.  Broken markup is read as far as it can be.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[["page_id", "url"]].assign(text=[model.text(p) for p in pdf["page"]])

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(page, F.lit("")).alias("page"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:2])
    return rows.mapInPandas(run, f"{kinds}, text string").withColumn("n_chars", F.length("text").cast("long"))
