"""Gap-weighted subsequence kernel on words, as explicit weights.

A word is described by all its subsequences of three characters, each weighted
by ``DECAY`` to the power of the stretch it spans.  Inserted or left-out characters
only lengthen some stretches, so ``id-iot`` stays close to ``idiot``.  The word's
ends count as characters.
"""

from __future__ import annotations

import itertools

import numpy as np

DECAY = 0.5
LETTERS = 64
#: Longer words are read in overlapping stretches of this many characters.
STRETCH = 14
#: Numbers that a projection gathers at a time.
GATHERED = 4_000_000
_TRIPLES = {n: np.array(list(itertools.combinations(range(n), 3))) for n in range(3, STRETCH + 1)}


def stretches(word: str) -> list[str]:
    marked = f"^{word}$"
    if len(marked) <= STRETCH:
        return [marked]
    return [marked[i:i + STRETCH] for i in range(0, len(marked) - STRETCH // 2, STRETCH // 2)]


def letter_codes(text: str) -> list[int]:
    """a-z have codes of their own, the marks too; other characters share the rest."""
    return [ord(c) - 96 if "a" <= c <= "z" else 27 if c == "^" else 28 if c == "$" else 29 + ord(c) % 35 for c in text]


def features(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per text length: positions of the texts, subsequence numbers and their weights."""
    by_length: dict[int, list[int]] = {}
    for i, text in enumerate(texts):
        by_length.setdefault(len(text), []).append(i)
    found = []
    for length, places in by_length.items():
        if length >= 3:
            codes = np.array([letter_codes(texts[i]) for i in places])
            t = _TRIPLES[length]
            numbers = (codes[:, t[:, 0]] * LETTERS + codes[:, t[:, 1]]) * LETTERS + codes[:, t[:, 2]]
            found.append((np.array(places), numbers, DECAY ** (t[:, 2] - t[:, 0] + 1.0)))
    return found


def norms(numbers: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Length of each feature vector; a subsequence that occurs twice adds up first."""
    order = np.argsort(numbers, axis=1)
    numbers = np.take_along_axis(numbers, order, 1)
    sums = np.cumsum(weights[order], axis=1)
    last = np.append(numbers[:, 1:] != numbers[:, :-1], np.ones((len(numbers), 1), bool), axis=1)
    row, column = np.nonzero(last)
    totals = sums[row, column]
    parts = np.diff(totals, prepend=0.0)
    first = np.append(True, row[1:] != row[:-1])
    parts[first] = totals[first]
    return np.sqrt(np.bincount(row, parts ** 2, len(numbers)))


def project(texts: list[str], table: np.ndarray) -> np.ndarray:
    """Product of each text's unit feature vector with the columns of ``table``."""
    out = np.zeros((len(texts), table.shape[1]), np.float32)
    for places, numbers, weights in features(texts):
        step = max(1, GATHERED // (numbers.shape[1] * table.shape[1]))
        for at in range(0, len(places), step):
            part = numbers[at:at + step]
            values = np.einsum("nt...,t->n...", table[part], weights.astype(np.float32))
            out[places[at:at + step]] = values / norms(part, weights)[:, None]
    return out


def vectors(texts: list[str]) -> np.ndarray:
    """Unit feature vectors as columns, for a few texts."""
    table = np.zeros((LETTERS ** 3, len(texts)), np.float32)
    for places, numbers, weights in features(texts):
        for place, row in zip(places, numbers):
            np.add.at(table[:, place], row, weights)
    table /= np.maximum(np.sqrt(np.einsum("ij,ij->j", table, table)), 1e-9)
    return table
