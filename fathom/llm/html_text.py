"""Main text of web pages, by a recurrent network that labels every block.

A page is read as the sequence of its text blocks.  Each block is described by the path of tags,
classes and ids that leads to it and by its hashed words; a bidirectional LSTM reads the sequence
both ways, so a block is judged with the whole page in view.  The network learns from a bounded
sample of the pages themselves: containers with a standard meaning (``article``, ``nav``,
``footer``, ...) give the labels, and where no container marks the article, the innermost one that
holds most of the page's own text does.  Copies of the pages in which these containers go by other
usual names, with notices, forms and comments added, teach the network pages without them.
"""

from __future__ import annotations

import functools
import html
import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.common import text, text_slices
from fathom.session import ship_package
from fathom.sources.tables import read_table

# Pages that a model learns from, and the blocks and characters that it reads of each.
TRAINING_PAGES = 200
TRAINING_BLOCKS = 400
TRAINING_CHARS = 50_000
# Blocks of a page whose inputs are held at one time.
_PIECE = 4096
_PATH_BITS, _WORD_BITS, _HIDDEN = 10, 7, 12
_INPUTS = (1 << _PATH_BITS) + (1 << _WORD_BITS) + 2

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

# Usual names of containers: the first is the standard element, the others are classes or ids.
_MAIN = ["article", "content", "post", "entry", "main", "story", "body-text"]
_ASIDE = {
    "nav": ["menu", "navbar", "navigation", "breadcrumbs", "topnav"],
    "footer": ["footer", "bottom", "copyright", "site-footer"],
    "header": ["masthead", "banner", "site-header", "header"],
    "aside": ["sidebar", "related", "widget", "rail"],
    "form": ["newsletter", "login", "search", "subscribe"],
    "ad": ["ad", "ads", "advert", "sponsored", "promo", "advertisement"],
    "notice": ["notice", "cookie-notice", "consent", "alert", "cookie-banner"],
    "comments": ["comments", "comment", "comment-list", "replies", "disqus"],
}


@dataclass
class Block:
    """One run of text that no block element interrupts."""

    path: tuple[str, ...]
    text: str
    linked: int = 0  # characters inside links


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with character references decoded and white space joined.

    Broken markup is read as browsers do: comments and scripts without an end take the rest, and
    an element ends with the one around it.  The head, scripts and styles hold no text.
    """
    found, stack, parts = [], [], []
    linked = start = 0

    def end_block():
        nonlocal parts, linked
        words = " ".join("".join(parts).split())
        if words:
            found.append(Block(tuple(n for _, names in stack for n in names), words, linked))
        parts, linked = [], 0

    def add(raw: str):
        nonlocal linked
        if raw and not any(tag == "head" for tag, _ in stack):
            parts.append(html.unescape(raw))
            if any(tag == "a" for tag, _ in stack):
                linked += len(raw)

    for m in _MARKUP.finditer(page):
        add(page[start:m.start()])
        start = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            end_block()
        if m[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                del stack[at:]
        elif tag not in _VOID and not m[4].endswith("/"):
            if tag not in _INLINE:  # a paragraph ends where the next block begins
                at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == "p"), None)
                if at is not None:
                    del stack[at:]
            if tag == "body":
                stack.clear()
            names = [n for v in _NAMES.findall(m[4]) for n in re.findall(r"[a-z]+", "".join(v).lower())]
            stack.append((tag, (f"<{tag}>", *names)))
    add(page[start:])
    end_block()
    return found


def _label(block: Block) -> int:
    """1 for text of the article, 0 for anything around or between, -1 if the containers don't tell."""
    names = set(block.path)
    if names & {"<nav>", "<footer>", "<aside>", "<form>", "<header>", "<menu>"}:
        return 0
    if names & {n for others in _ASIDE.values() for name in others for n in [name] if "-" not in name}:
        return 0
    return 1 if names & {"<article>", "<main>"} else -1


def _labels(page: list[Block]) -> list[int]:
    """The label of each block; without a standard container, the one with most of the open text is the article."""
    labels = [_label(b) for b in page]
    if 1 in labels or -1 not in labels:
        return labels
    by_path, held = Counter(), Counter()
    for block, label in zip(page, labels):
        if label < 0:
            by_path[block.path] += max(1, len(block.text) - block.linked)
    for path, size in by_path.items():
        for depth in {0, *(i for i, name in enumerate(path) if name.startswith("<"))}:
            held[path[:depth]] += size
    article = max((c for c, size in held.items() if 2 * size > by_path.total()), key=len)
    return [1 if label < 0 and b.path[:len(article)] == article else label for b, label in zip(page, labels)]


def _excerpt(page: list[Block]) -> list[dict]:
    """Labelled blocks to learn from: the whole page, or of a long one the part where its article begins."""
    labels = _labels(page)
    long = len(page) > TRAINING_BLOCKS and 1 in labels
    start = max(0, labels.index(1) - TRAINING_BLOCKS // 4) if long else 0
    chosen, left = [], TRAINING_CHARS
    for block, label in zip(page[start:start + TRAINING_BLOCKS], labels[start:]):
        if left <= 0:
            break
        chosen.append({"path": block.path, "text": block.text[:left], "linked": min(block.linked, left), "label": label})
        left -= len(block.text)
    return chosen


def _renamed(page: list[Block], labels: list[int], rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The page under another template, with blocks of other kinds added around and inside the article."""
    pick = lambda values: values[int(rng.integers(len(values)))]
    split = lambda name: tuple(name.split("-"))
    names = {kind: split(pick(others)) for kind, others in _ASIDE.items()}
    main = ("<div>", *split(pick(_MAIN[1:]))) if rng.random() < 0.6 else (pick(["<article>", "<main>"]),)
    out, out_labels = [], []

    def add_other():
        kind = pick(list(_ASIDE))
        tag = f"<{kind}>" if kind in ("nav", "footer", "header", "aside", "form") and rng.random() < 0.5 else "<div>"
        inside = main if rng.random() < 0.4 else ()
        classes = names[kind] if tag == "<div>" or rng.random() < 0.3 else ()
        for _ in range(int(rng.integers(1, 4))):
            source = pick(page)
            out.append(Block(("<body>", *inside, tag, *classes, pick(["<p>", "<li>", "<div>", "<h2>"])), source.text,
                             pick([0, len(source.text)])))
            out_labels.append(0)

    for block, label in zip(page, labels):
        if rng.random() < 0.15:
            add_other()
        path = block.path
        if label == 1:
            around = [i for i, n in enumerate(path) if n.startswith("<")][:-1]
            at = max((i for i, n in enumerate(path) if n in ("<article>", "<main>")), default=max(around, default=0))
            path = (*path[:at], *main, *path[at + 1:])
        elif label == 0:
            kind = next((k for k in _ASIDE if f"<{k}>" in path), None)
            if kind and rng.random() < 0.5:
                at = path.index(f"<{kind}>")
                path = (*path[:at], "<div>", *names[kind], *path[at + 1:])
        out.append(Block(path, block.text, block.linked))
        out_labels.append(label)
    add_other()
    return out, out_labels


@functools.lru_cache(maxsize=10_000)
def _path_inputs(path: tuple[str, ...]) -> list[int]:
    return [zlib.crc32(n.encode()) >> (32 - _PATH_BITS) for n in path]


def _vectors(page: list[Block]) -> np.ndarray:
    """Tag path, hashed words, length and share of links of each block.

    A word is hashed from its first and last byte and its length, for all words of a page at once.
    """
    x = np.zeros((len(page), _INPUTS), np.float32)
    for row, b in zip(x, page):
        row[_path_inputs(b.path)] = 1
        row[-2:] = min(1.0, math.log1p(len(b.text)) / 10), b.linked / (len(b.text) + 1)
    data = np.frombuffer("".join(b.text + "\n" for b in page).encode(), np.uint8)  # blocks hold no line feeds
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.append(0, ends[:-1] + 1)
    word = (data[starts] * 31 + data[ends - 1] * 131 + (ends - starts) * 7) % (1 << _WORD_BITS)
    block = np.cumsum(data[ends] == 10) - (data[ends] == 10)
    counts = np.bincount((block << _WORD_BITS) + word, minlength=len(page) << _WORD_BITS).reshape(len(page), -1)
    x[:, 1 << _PATH_BITS:-2] = counts / counts.sum(axis=1, keepdims=True)
    return x


def _sigmoid(z):
    return 0.5 + 0.5 * np.tanh(0.5 * z)


@dataclass
class BlockLabeller:
    """Bidirectional LSTM with one output per block."""

    params: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def new(cls, rng: np.random.Generator) -> BlockLabeller:
        h, one_way = _HIDDEN, []
        for _ in range(2):
            bias = np.zeros(4 * h)
            bias[h:2 * h] = 1  # remember at first
            one_way += [rng.normal(0, 0.1, (_INPUTS, 4 * h)), rng.normal(0, 0.2, (h, 4 * h)), bias]
        return cls([p.astype(np.float32) for p in (*one_way, rng.normal(0, 0.2, 2 * h), np.zeros(1))])

    @staticmethod
    def _read(z, mask, wh, kept=None):
        """States of one direction; ``z`` holds what the inputs of (pages, blocks) add to the gates.

        Padded blocks leave the state as it is.  ``kept`` collects what learning needs of each step.
        """
        h = c = np.zeros((len(z), _HIDDEN), np.float32)
        for t in range(z.shape[1]):
            gates = z[:, t] + h @ wh
            opened, g = _sigmoid(gates[:, :3 * _HIDDEN]), np.tanh(gates[:, 3 * _HIDDEN:])
            i, f, o = opened[:, :_HIDDEN], opened[:, _HIDDEN:2 * _HIDDEN], opened[:, 2 * _HIDDEN:]
            m = mask[:, t, None]
            new_c = m * (f * c + i * g) + (1 - m) * c
            new_h = m * (o * np.tanh(new_c)) + (1 - m) * h
            if kept is not None:
                kept.append((h, c, i, f, o, g, new_c, m))
            h, c = new_h, new_c
            z[:, t, :_HIDDEN] = h
        return z[:, :, :_HIDDEN]

    @staticmethod
    def _learn(x, kept, wh, dout):
        """Gradients of one direction's parameters from those of its states."""
        dz = np.zeros((*dout.shape[:2], 4 * _HIDDEN), np.float32)
        dwh, dh, dc = np.zeros_like(wh), 0, 0
        for t in reversed(range(len(kept))):
            h, c, i, f, o, g, new_c, m = kept[t]
            dh = dh + dout[:, t]
            tanh = np.tanh(new_c)
            dnew = m * dh * o * (1 - tanh ** 2) + dc
            inner = m * dnew
            dz[:, t] = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), m * dh * tanh * o * (1 - o),
                                       inner * i * (1 - g ** 2)], axis=1)
            dwh += h.T @ dz[:, t]
            dh, dc = (1 - m) * dh + dz[:, t] @ wh.T, inner * f + (1 - m) * dnew
        flat = dz.reshape(-1, dz.shape[-1])
        return [x.reshape(-1, x.shape[-1]).T @ flat, dwh, flat.sum(axis=0)]

    def _gates(self, page: list[Block]) -> np.ndarray:
        """What each block adds to the gates of both directions; few blocks' inputs exist at a time."""
        weights = np.concatenate([self.params[0], self.params[3]], axis=1)
        return np.concatenate([_vectors(page[i:i + _PIECE]) @ weights for i in range(0, len(page), _PIECE)])

    def _forward(self, gates, mask, kept=None, kept_back=None):
        """States and scores of (pages, blocks) from what their inputs add to the gates."""
        p, ways = self.params, 4 * _HIDDEN
        ahead = self._read(gates[:, :, :ways] + p[2], mask, p[1], kept)
        back = self._read(gates[:, ::-1, ways:] + p[5], mask[:, ::-1], p[4], kept_back)
        states = np.concatenate([ahead, back[:, ::-1]], axis=2)
        return states, states @ p[6] + p[7]

    def fit(self, pages: list[tuple[list[Block], list[int]]], rng: np.random.Generator, epochs: int = 8) -> None:
        """Learn from (blocks, labels) of pages by Adam; blocks labelled -1 do not count."""
        first, second = [np.zeros_like(p) for p in self.params], [np.zeros_like(p) for p in self.params]
        step = 0
        for _ in range(epochs):
            # pages of similar length together, the batches in any order
            by_length = sorted(rng.permutation(len(pages)), key=lambda i: len(pages[i][1]))
            batches = np.array_split(by_length, -(-len(pages) // 32))
            for part in (batches[i] for i in rng.permutation(len(batches))):
                x, mask = _padded([_vectors(pages[i][0]) for i in part])
                y = np.zeros(mask.shape, np.float32)
                for row, i in enumerate(part):
                    y[row, :len(pages[i][1])] = pages[i][1]
                kept, kept_back = [], []
                gates = x @ np.concatenate([self.params[0], self.params[3]], axis=1)
                states, z = self._forward(gates, mask, kept, kept_back)
                counted = mask * (y >= 0)
                error = counted * (_sigmoid(z) - y) / max(1, counted.sum())
                dstates = error[:, :, None] * self.params[6]
                grads = [*self._learn(x, kept, self.params[1], dstates[:, :, :_HIDDEN]),
                         *self._learn(x[:, ::-1], kept_back, self.params[4], dstates[:, ::-1, _HIDDEN:]),
                         np.einsum("ntk,nt->k", states, error), error.sum(keepdims=True).reshape(1)]
                step += 1
                for p, g, m, s in zip(self.params, grads, first, second):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def main_text(self, pages: list[str]) -> list[str]:
        """Text of the blocks that belong to the article, joined by spaces."""
        read = [blocks(p) for p in pages]
        texts = [""] * len(pages)
        order = sorted((i for i in range(len(pages)) if read[i]), key=lambda i: len(read[i]))
        while order:
            size = max(1, min(256, 8192 // len(read[order[-1]])))
            part, order = order[-size:], order[:-size]
            _, z = self._forward(*_padded([self._gates(read[i]) for i in part]))
            for row, i in enumerate(part):
                texts[i] = " ".join(b.text for b, score in zip(read[i], z[row]) if score > 0)
        return texts


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for i, p in enumerate(pages):
        x[i, :len(p)], mask[i, :len(p)] = p, 1
    return x, mask


def train(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", variants: int = 3) -> BlockLabeller:
    """Fit a labeller on at most TRAINING_PAGES pages, spread evenly over the table.

    Long pages give an excerpt.  Without any text to learn from, the labeller finds no article.
    """
    ship_package(pages.sparkSession)
    step = -(-pages.count() // TRAINING_PAGES) or 1

    def excerpts(batches):
        kind = pa.list_(pa.struct({"path": pa.list_(pa.string()), "text": pa.string(), "linked": pa.int64(), "label": pa.int64()}))
        for part in text_slices(batches, 0):
            yield pa.RecordBatch.from_arrays([pa.array([_excerpt(blocks(p)) for p in part.column(0).to_pylist()], kind)], ["page"])

    rows = (pages.select(text(html_col).alias("html"),
                         F.pmod(F.xxhash64(id_col, F.monotonically_increasing_id()), F.lit(step)).alias("turn"))
            .filter((F.col("turn") == 0) & (F.col("html") != "")).select("html").limit(TRAINING_PAGES)
            .mapInArrow(excerpts, "page array<struct<path:array<string>,text:string,linked:long,label:long>>").collect())
    rng = np.random.default_rng(11)
    examples = []
    for row in rows:
        page, labels = [Block(tuple(b["path"]), b["text"], b["linked"]) for b in row["page"]], [b["label"] for b in row["page"]]
        if page:
            examples += [(page, labels)] + [_renamed(page, labels, rng) for _ in range(variants)]
    model = BlockLabeller.new(rng)
    if examples:
        model.fit(examples, rng, epochs=max(8, 6400 // len(examples)))
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """(page_id, url, text) per row of ``pages``; pages that are NULL, empty or without an article have empty text.

    Repeated rows give repeated results, and an empty table an empty one.
    Other columns are ignored, whatever their names.
    """
    ship_package(pages.sparkSession)

    def extract(batches):
        for part in text_slices(batches, 2):
            texts = model.main_text(part.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        text(html_col).alias("html")).mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its main text."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
