"""The main text of web pages, found by a linear-chain conditional random field over text blocks.

A page becomes the sequence of its leaf blocks: runs of text between tags that start or end a
block. Each block has features of its ancestors (tags, class and id words) and of its text. The
model scores each block and each change between main text and the rest, so a block is judged
together with its neighbours; Viterbi decoding finds the best labelling of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.labelled_pages import labelled_pages

# Elements whose content is never text of the page.
SKIPPED = {"script", "style", "title", "noscript", "template", "textarea", "svg", "iframe", "select", "object"}
# Those that run to the end of the page if nothing ends them; the others are then passed over as a tag alone.
ENDLESS = {"script", "style", "title", "textarea"}
# Elements that run within a line; all others start and end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

STEPS = 400
PACE = 0.1
DECAY = 1e-3


def read_blocks(page: str, known: dict[str, int], grow: bool = False) -> tuple[list[str], list[list[int]]]:
    """Text and feature numbers of each leaf block; ``grow`` gives new features a number in ``known``."""

    def numbers(names: Iterator[str]) -> set[int]:
        return {known.setdefault(n, len(known)) if grow else known[n] for n in names if grow or n in known}

    texts, features = [], []
    stack: list[tuple[str, frozenset[int]]] = [("", frozenset())]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0
    filled = False

    def close_block() -> None:
        nonlocal linked, filled
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            size = len(text)
            names = [f"size {min(size, 2000).bit_length()}", f"end {text[-1] if text[-1] in '.!?:' else ''}", f"links {min(4, 4 * linked // size)}", f"sign {'©' in text}"]
            texts.append(text)
            features.append([*inside, *numbers(names)])
        parts.clear()
        linked, filled = 0, False

    inside = stack[-1][1]
    end = len(page)
    while at < end:
        tag = _TOKEN.search(page, at)
        text = page[at : tag.start() if tag else end]
        if text:
            if not filled and not text.isspace():
                inside, filled = stack[-1][1], True
            parts.append(text)
            if opened["a"]:
                linked += len(text)
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if name not in INLINE:
            close_block()
        elif name == "br":
            parts.append(" ")
        if closing:
            if opened[name]:
                while stack[-1][0] != name:
                    opened[stack.pop()[0]] -= 1
                opened[stack.pop()[0]] -= 1
        elif name in SKIPPED:
            if name == "svg" and attributes.endswith("/"):
                continue
            over = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = over.end() if over else end if name in ENDLESS else at
        elif name not in VOID and not attributes.endswith("/"):
            if name in ("p", "li") and stack[-1][0] == name:
                opened[stack.pop()[0]] -= 1
            words = {w for found in _NAMES.findall(attributes) for w in _WORD.findall("".join(found).lower())} if attributes else ()
            own = numbers([f"tag {name}"] * (name not in INLINE) + [f"name {w}" for w in words])
            stack.append((name, stack[-1][1] if own <= stack[-1][1] else stack[-1][1] | own))
            opened[name] += 1
    close_block()
    return texts, features


@dataclass(frozen=True)
class BlockModel:
    """Feature numbers, a weight per feature (for main text), and scores of going from one label to the next."""

    known: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: list[list[int]]) -> list[bool]:
        """The best labels of a page's blocks."""
        (stay, enter), (leave, go_on) = self.moves.tolist()
        other = main = 0.0
        back = []
        for number, block in enumerate(features):
            score = float(self.weights[block].sum())
            if number:
                back.append((main + leave > other + stay, main + go_on > other + enter))
                other, main = max(main + leave, other + stay), max(main + go_on, other + enter)
            main += score
        labels = [main > other] if features else []
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def train_block_model(pages: list[tuple[str, list[bool]]]) -> BlockModel:
    """Fit to labelled pages by gradient steps on their likelihood; all pages go forward and backward together."""
    known: dict[str, int] = {}
    read = [(read_blocks(page, known, grow=True)[1], labels) for page, labels in pages]
    longest = max(len(labels) for _, labels in read)
    at = [(p * longest + t, f) for p, (blocks, _) in enumerate(read) for t, block in enumerate(blocks) for f in block]
    place, feature = np.array(at).T
    shape = (len(read), longest)
    truth, there = np.zeros(shape), np.zeros(shape, bool)
    for p, (_, labels) in enumerate(read):
        truth[p, : len(labels)], there[p, : len(labels)] = labels, True
    pairs = there[:, 1:]
    seen = np.array([[(pairs & (truth[:, :-1] == i) & (truth[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])

    values = np.zeros(len(known) + 4)
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        moves = values[-4:].reshape(2, 2)
        score = np.bincount(place, values[feature], truth.size).reshape(shape)
        score = np.stack([np.zeros(shape), score], 2)
        forward, backward = np.zeros((*shape, 2)), np.zeros((*shape, 2))
        forward[:, 0] = score[:, 0]
        for t in range(1, longest):
            new = np.logaddexp(forward[:, t - 1, :1] + moves[0], forward[:, t - 1, 1:] + moves[1]) + score[:, t]
            forward[:, t] = np.where(there[:, t, None], new, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = score[:, t + 1] + backward[:, t + 1]
            new = np.stack([np.logaddexp(*(ahead + moves[i]).T) for i in (0, 1)], 1)
            backward[:, t] = np.where(there[:, t + 1, None], new, 0)
        total = np.logaddexp(*forward[:, -1].T)
        main = np.where(there, np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]), 0)
        both = forward[:, :-1, :, None] + moves + (score + backward)[:, 1:, None, :] - total[:, None, None, None]
        expected = np.where(pairs[:, :, None, None], np.exp(np.minimum(both, 0)), 0).sum((0, 1))
        slope = np.append(np.bincount(feature, (truth - main).ravel()[place], len(known)), seen - expected) / len(read) - DECAY * values
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        values += PACE * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return BlockModel(known, values[:-4], values[-4:].reshape(2, 2))


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole column ``html``: its blocks, joined by line breaks.

    Character references are decoded, and white space within a block becomes one space. A null or
    empty page, or one without main text, has an empty ``text``. A column of that name is replaced.
    """

    @F.arrow_udf("string")
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = []
            for page in column:
                texts, features = read_blocks(page.as_py() or "", model.known)
                found.append("\n".join(t for t, main in zip(texts, model.decode(features), strict=True) if main))
            yield pa.array(found, pa.string())

    return pages.withColumn("text", extract("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    found = extract_main_text(pages, train_block_model(labelled_pages()))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
