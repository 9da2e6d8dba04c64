"""Word-shingle sets and their SuperMinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE = 5
SLOTS = 128
PARITY_BITS = 1024
CACHE_WORDS = 500_000
BLOCK = 1 << 15


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for every 64-bit value, one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all ``SHINGLE``-word runs; a shorter text is one run."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(values))
    count = len(values) - size + 1
    run = np.full(count, size, np.uint64)
    for i in range(size):
        run = mix(run + values[i:i + count])
    return np.unique(run)


def signature(elements: np.ndarray) -> np.ndarray:
    """SuperMinHash: in each slot the smallest rank + fraction any element got there.

    Every element deals itself ranks 0, 1, 2, ... over the slots in an order of
    its own (a shuffle drawn from its hash).  Once every slot holds less than the
    next rank, later ranks cannot win and the deal stops.
    """
    slots = np.full(SLOTS, np.inf)
    for start in range(0, len(elements), BLOCK):
        state = elements[start:start + BLOCK]
        rows = np.arange(len(state))
        order = np.broadcast_to(np.arange(SLOTS, dtype=np.uint8), (len(state), SLOTS)).copy()
        for rank in range(SLOTS):
            if slots.max() <= rank:
                break
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            fraction = (state >> np.uint64(12)) * 2.0 ** -52
            other = rank + ((state & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - rank) >> np.uint64(32)).astype(np.int64)
            slot = order[rows, other]
            order[rows, other] = order[:, rank]
            np.minimum.at(slots, slot, fraction + rank)
    return slots


def bands(slots: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each ``rows`` neighbouring slots."""
    values = slots.view(np.uint64).reshape(-1, rows)
    key = np.arange(len(values), dtype=np.uint64)
    for column in values.T:
        key = mix(key + column)
    return key.view(np.int64)


def sketch(slots: np.ndarray) -> np.ndarray:
    """One bit of every slot, packed; equal slots have equal bits, others agree half the time."""
    return np.packbits(mix(slots.view(np.uint64)) & np.uint64(1) > 0).view(np.int64)


def parity(elements: np.ndarray) -> np.ndarray:
    """Whether an odd number of elements falls on each of ``PARITY_BITS`` places, packed.

    Two sets' bits differ in at most as many places as there are elements in only one of them.
    """
    found = np.bincount((elements % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits(found & 1 > 0).view(np.int64)
