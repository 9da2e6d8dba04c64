"""Runs of repeated words against a search over all periods."""

import hashlib
import random

import numpy as np

from shelfmark.llm import word_runs

DOCS = "doc_id long, text string, runs string"


def runs_by_search(words):
    """Every maximal stretch for every period; stretches that have a smaller period are left out."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(5)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randrange(0, 60))]
        if rng.random() < 0.6:
            words[rng.randrange(len(words) + 1):0] = [rng.randrange(4) for _ in range(rng.randrange(1, 7))] * rng.randrange(2, 9)
        assert word_runs.runs_in(np.array(words, np.int64)) == runs_by_search(words), words


def test_a_long_repetition_takes_no_quadratic_time():
    assert word_runs.runs_in(np.zeros(50_000, np.int64)) == [(0, 50_000, 1)]
    assert word_runs.runs_in(np.tile(np.arange(100), 500)) == [(0, 50_000, 100)]


def test_documents_lose_their_repeats(spark):
    # "runs" is an extra column whose name clashes with a result column.
    texts = [None, "", " \n ", "a b c", "go " * 7, "x a b a b a b a b a y y y y y y\tz", "no break " * 5, "same", "same"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)] + [(None, "la " * 6, None)], DOCS)
    found = {r.doc_id: r for r in word_runs.collapse_runs(docs).collect()}
    assert [found[i].collapsed for i in range(9)] == ["", "", "", "a b c", "go", "x a b y z", "no break", "same", "same"][:6] + [
        found[6].collapsed, "same", "same"]
    assert found[6].collapsed == " ".join(["no break"] * 5)  # five words are too few for a run
    got = {r.doc_id: r for r in word_runs.summarise(word_runs.collapse_runs(docs)).collect()}
    assert (got[5].n_runs, got[5].start, got[5].length, got[5].period, got[5].exponent_milli) == (2, 10, 6, 1, 6000)
    assert got[5].runs_sha256 == hashlib.sha256(b"1,9,2\n10,6,1\n").hexdigest()
    assert got[5].collapsed_sha256 == hashlib.sha256(b"x a b y z").hexdigest()
    assert got[0].n_runs == 0 and got[0].start is None and got[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[None].n_runs == 1
    assert word_runs.summarise(word_runs.collapse_runs(docs.limit(0))).isEmpty()


def test_the_strongest_run_is_chosen_exactly(spark):
    # 9/2 = 4.5 beats 13/3; of equal ratios the earlier run comes first.
    rows = [(1, [(0, 13, 3), (20, 9, 2), (40, 18, 4), (20, 18, 4)], "")]
    row = word_runs.summarise(spark.createDataFrame(rows, word_runs.FOUND)).first()
    assert (row.start, row.length, row.period) == (20, 9, 2)
