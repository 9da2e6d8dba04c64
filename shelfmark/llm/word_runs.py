"""Stretches of words that repeat periodically, and texts without the repeats.

A run is a stretch of words with period q (words q apart are identical) that no neighbouring
word extends.  Runs of at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods are reported.

They are found with an enhanced suffix array.  Two suffixes in one LCP interval of depth
d that start d words apart mark a square, a stretch said twice.  If they lie in different
child intervals the square can't move right, so it ends where its run ends.  For each
interval it is enough to look from the suffixes of all children but the largest; the inverse
suffix array says where the suffix d words on or back lies.  Each such square is then
rotated left as far as it goes, which gives the whole run.  Squares of a repeated root
give the same run again and are dropped.

Two neighbouring words of such a run occur at least three times in the text, so the suffix
array only has to hold stretches made of such pairs.  That drops no run.

Defined results for odd input: a null or empty text has no words and no runs; repeated
rows are handled row by row; an empty table gives an empty result; columns other than
doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
OUT_ROWS = 500
FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def repetitive_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """(first, end) of the stretches whose neighbouring words all occur together often enough for a run."""
    if len(words) < MIN_WORDS:
        return []
    pairs = words[:-1] * (int(words.max()) + 1) + words[1:]
    _, which, times = np.unique(pairs, return_inverse=True, return_counts=True)
    often = np.concatenate(([False], times[which] >= MIN_REPEATS - 1, [False]))
    edges = np.flatnonzero(often[1:] != often[:-1])
    return [(a, b + 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b + 1 - a >= MIN_WORDS]


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order, place of each suffix), by doubling the compared length."""
    n, step = len(words), 1
    place = np.unique(words, return_inverse=True)[1]
    while True:
        following = np.zeros(n, np.int64)
        following[:max(n - step, 0)] = place[step:] + 1
        keys = place * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        place = np.empty(n, np.int64)
        place[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if place[order[-1]] == n - 1:
            return order, place
        step *= 2


def common_prefixes(words: list[int], order: list[int], place: list[int]) -> list[int]:
    """Words that each suffix shares with the one before it in order (Kasai's method)."""
    n, shared, lengths = len(words), 0, [0] * len(words)
    for i in range(n):
        if place[i] == 0:
            shared = 0
            continue
        j = order[place[i] - 1]
        while i + shared < n and j + shared < n and words[i + shared] == words[j + shared]:
            shared += 1
        lengths[place[i]] = shared
        shared = max(shared - 1, 0)
    return lengths


def lcp_intervals(lengths: list[int]) -> Iterator[tuple[int, list[int]]]:
    """(depth, borders of its children) of each LCP interval, inner ones first."""
    n, opened = len(lengths), [(0, [0])]
    for k in range(1, n + 1):
        depth, left = (lengths[k] if k < n else 0), k - 1
        while opened[-1][0] > depth:
            inner, borders = opened.pop()
            yield inner, [*borders, k]
            left = borders[0]
        if opened[-1][0] < depth:
            opened.append((depth, [left]))
        opened[-1][1].append(k)


def branching_squares(order: list[int], place: list[int], lengths: list[int]) -> set[tuple[int, int]]:
    """(period, end) of the squares that the next word breaks."""
    n, squares = len(order), set()
    for depth, borders in lcp_intervals(lengths):
        children = list(zip(borders, borders[1:]))
        children.remove(max(children, key=lambda child: child[1] - child[0]))
        for first, end in children:
            for i in order[first:end]:
                for start, other in ((i, i + depth), (i - depth, i - depth)):
                    if 0 <= other < n and borders[0] <= place[other] < borders[-1] and not first <= place[other] < end:
                        squares.add((depth, start + 2 * depth))
    return squares


def runs_in(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every reported run, by start, then period."""
    stretches = repetitive_stretches(words)
    if not stretches:
        return []
    # Each stretch is followed by a number of its own, which no suffix shares.
    joined = np.concatenate([part for k, (a, b) in enumerate(stretches) for part in (words[a:b], [-k - 1])])
    source = np.concatenate([np.arange(a, b + 1) for a, b in stretches]).tolist()
    order, place = (found.tolist() for found in suffix_array(joined))
    joined = joined.tolist()
    found: dict[int, list[tuple[int, int]]] = {}
    for period, end in sorted(branching_squares(order, place, common_prefixes(joined, order, place))):
        start = end - 2 * period
        known = found.setdefault(end, [])
        if any(period % root == 0 and first <= start for first, root in known):
            continue
        while start and joined[start - 1] == joined[start - 1 + period]:
            start -= 1
        if end - start >= max(MIN_WORDS, MIN_REPEATS * period):
            known.append((start, period))
    return sorted((source[start], end - start, period) for end, runs in found.items() for start, period in runs)


def collapse(text: bytes) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text, and its words without those after the first period of a run."""
    words = text.split()  # on bytes: blank, tab, line feed, vertical tab, form feed and return
    numbers: dict[bytes, int] = {}
    runs = runs_in(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document: its runs, by start, then period, and its words without their repeats."""
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, OUT_ROWS):
                part = batch.slice(at, OUT_ROWS)
                texts = part.column(1).cast(pa.binary()).to_pylist()
                results = [collapse(text or b"") for text in texts]
                runs = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in results]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(runs, pa.list_(run)),
                     pa.array([text for _, text in results], pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, FOUND)


def strongest_first(runs: Column) -> Column:
    """Runs by exact length / period, longest repetition first, then by start and period."""
    def compare(a: Column, b: Column) -> Column:
        more = a["length"] * b["period"] - b["length"] * a["period"]
        by_place = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(more != 0, -more).otherwise(by_place)).cast("int")

    return F.array_sort(runs, compare)


def summarise(found: DataFrame) -> DataFrame:
    """One row per document: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    top = F.get(strongest_first(F.col("runs")), F.lit(0))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        "top.start", "top.length", "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
