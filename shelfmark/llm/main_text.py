"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: stretches of text without a block-level tag in
between.  Each block has features of its ancestor tags, their class and id
words, and of its text; the field adds weights for staying in or leaving the
article from one block to the next.  It is trained on labelled pages by gradient
ascent on their likelihood, and decoded with Viterbi.

Scripts, styles and other elements without readable text never become blocks.
White space inside a block becomes one blank, character references are decoded,
and the article's blocks are joined with line feeds in page order.

Defined results for odd input: a null or empty page has the empty text; text outside
any tag is a block of its own; unclosed and wrongly nested tags are accepted;
repeated pages are each extracted; other columns of the input are ignored.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shelfmark.llm.page_labels import LabelledPage, example_pages

#: As browsers read tags: quotes count only after an equals sign, and an unfinished tag ends with the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>script|style|noscript|template|svg|textarea|select|title|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/)?(?P<name>[a-zA-Z][a-zA-Z0-9-]*)(?P<attributes>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|$)|<[!?][^>]*+(?:>|$)", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr button".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An open element of these kinds ends when the next of its kind begins.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())


@dataclass
class Block:
    text: str
    features: list[str]


def _marks(name: str, attributes: str) -> tuple[str, ...]:
    words = [w for m in ATTRIBUTE.finditer(attributes) for w in re.split(r"[^a-z]+", (m[2] or m[3] or m[4] or "").lower()) if w]
    return (f"in:{name}", *(f"word:{w}" for w in words))


def _features(text: str, linked: int, stack: list[tuple[str, tuple[str, ...]]]) -> list[str]:
    found = {mark for _, marks in stack for mark in marks}
    found.add(f"tag:{stack[-1][0]}" if stack else "tag:none")
    words = text.count(" ") + 1
    found.add(f"words:{min(words.bit_length(), 7)}")
    found.add(f"linked:{4 * linked // max(len(text), 1)}")
    found.add("ends:" + ("stop" if text[-1] in ".!?…" else "open"))
    if "©" in text:
        found.add("copyright")
    return list(found)


def blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page in order."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links = linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, _features(text, linked, stack)))
        parts.clear()
        linked = 0

    page = page or ""
    for tag in TOKEN.finditer(page):
        piece = page[at:tag.start()]
        at = tag.end()
        if piece:
            parts.append(piece)
            linked += len(piece) if links else 0
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if tag["close"] else 1
            elif name == "br":
                parts.append(" ")
            continue
        end_block()
        if tag["close"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in VOID:
            if name in SELF_ENDING and stack and stack[-1][0] == name:
                stack.pop()
            stack.append((name, _marks(name, tag["attributes"])))
    parts.append(page[at:])
    end_block()
    return found


@dataclass
class MainTextModel:
    """Weights of a two-state chain: article (1) and the rest (0)."""

    weights: dict[str, float]
    start: np.ndarray
    moves: np.ndarray
    _seen: dict = field(default_factory=dict, repr=False)

    def decode(self, found: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks."""
        (stay0, enter), (leave, stay1) = self.moves.tolist()
        out, inside = self.start.tolist()
        back = []
        for i, block in enumerate(found):
            score = sum(map(self.weights.get, block.features, [0.0] * len(block.features)))
            if i:
                from0, from1 = out >= inside + leave - stay0, inside + stay1 >= out + enter
                back.append((0 if from0 else 1, 1 if from1 else 0))
                out, inside = max(out + stay0, inside + leave), max(inside + stay1, out + enter)
            inside += score
        state = int(inside > out)
        labels = [state]
        for step in reversed(back):
            state = step[state]
            labels.append(state)
        return labels[::-1] if found else []

    def extract(self, page: str | None) -> str:
        found = blocks(page)
        return "\n".join(b.text for b, label in zip(found, self.decode(found)) if label)


def train(pages: list[LabelledPage], rounds: int = 250, rate: float = 0.5, decay: float = 1e-3) -> MainTextModel:
    """Maximise the likelihood of the labels; expected counts come from forward-backward.

    All pages run side by side: step t handles the t-th block of every page that has one.
    """
    cut = [blocks(p.html) for p in pages]
    usable = [(b, p.labels) for b, p in zip(cut, pages) if b and len(b) == len(p.labels)]
    names = sorted({f for b, _ in usable for block in b for f in block.features})
    number = {f: i for i, f in enumerate(names)}
    longest = max(len(b) for b, _ in usable)
    x = np.zeros((len(usable), longest, len(names)), np.float32)
    y = np.zeros((len(usable), longest), int)
    size = np.array([len(b) for b, _ in usable])
    for i, (b, labels) in enumerate(usable):
        y[i, :len(b)] = labels
        for t, block in enumerate(b):
            x[i, t, [number[f] for f in block.features]] = 1
    real = np.arange(longest) < size[:, None]
    w, start, moves = np.zeros(len(names)), np.zeros(2), np.zeros((2, 2))
    pages_at = np.arange(len(usable))
    sums = [np.zeros_like(v) for v in (w, start, moves)]
    for _ in range(rounds):
        node = np.zeros((len(usable), longest, 2))
        node[..., 1] = x @ w
        forward, backward = node.copy(), np.zeros_like(node)
        forward[:, 0] += start
        for t in range(1, longest):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1)
        for t in range(longest - 2, -1, -1):
            ahead = np.logaddexp.reduce(moves + (node[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], ahead, 0)
        total = np.logaddexp.reduce(forward[pages_at, size - 1], axis=1)
        chance = np.exp(forward + backward - total[:, None, None]) * real[..., None]
        pair = np.exp(forward[:, :-1, :, None] + moves + (node + backward)[:, 1:, None, :] - total[:, None, None, None])
        pair *= real[:, 1:, None, None]
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
        slopes = (np.einsum("ptf,pt->f", x, (y * real) - chance[..., 1]) / len(usable) - decay * w,
                  np.bincount(y[:, 0], minlength=2) / len(usable) - chance[:, 0].mean(axis=0),
                  (seen - pair.sum(axis=(0, 1))) / len(usable) - decay * moves)
        for value, slope, total_square in zip((w, start, moves), slopes, sums):
            total_square += slope ** 2
            value += rate * slope / np.sqrt(total_square + 1e-8)
    return MainTextModel(dict(zip(names, w.tolist())), start, moves)


def default_model() -> MainTextModel:
    return train(example_pages(600))


def extract_pages(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [shared.value.extract(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")
