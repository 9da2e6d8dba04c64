"""Toxicity: a support vector machine on words with a subsequence string kernel.

A text is as toxic as its most toxic word.  Training knows labels of whole texts
only, so each toxic text names a witness: of its words, the one that best tells
toxic from clean texts.  Witnesses are the positive examples, words of clean texts
the negative ones, those that look most like witnesses first.  The kernel is approximated
by its values at landmark words (Nyström); the machine is linear in them, which
folds into one weight per three-character subsequence.

Scores are a logistic function of the margin.  Letters set apart (``i d i o t``)
are read as one word.

The model is fitted on a bounded, hash-chosen sample of labelled rows (``sample_rows``).

Defined results for odd input: a null text, or one without letters, has score
0.05; rows with a null label or text do not train; repeated rows are each
scored; without toxic or without clean rows to learn from every score is 0.05.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm import string_kernel as kernel
from shelfmark.llm.tables import bounded_sample

WORD = re.compile(r"[^\W\d_](?:[\w'*@$!.-]*[^\W_])?")
APART = re.compile(r"(?<!\w)(?:[^\W\d_][ .*_-]){3,}[^\W\d_](?!\w)")
NO_EVIDENCE = 0.05
STEEPNESS = 6.0
CACHE_WORDS = 600_000
#: A word can be a witness if it is this many times likelier in toxic texts than in clean ones.
LIKELIER = 5


def words_of(text: str) -> set[str]:
    low = text.lower()
    found = set(WORD.findall(low))
    found.update([re.sub(r"[\W\d_]", "", w) for w in found if not w.isalpha()])
    found.update(re.sub(r"[ .*_-]", "", run) for run in APART.findall(low))
    found.discard("")
    return found


def with_insertions(word: str, count: int, rng: np.random.Generator) -> list[str]:
    """Copies of a word with one more letter inside."""
    if len(word) < 5:
        return []
    return [word[:i] + chr(97 + rng.integers(26)) + word[i:] for i in rng.integers(2, len(word) - 1, count)]


@dataclass
class ToxicityModel:
    weights: np.ndarray | None
    bias: float = 0.0
    #: The highest margin of a text with score 0.5.
    boundary: float = 0.0
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's output for each word; a long word counts as its worst stretch."""
        parts = [kernel.stretches(w) for w in words]
        flat = kernel.project([p for group in parts for p in group], self.weights)[:, 0] + self.bias
        starts = np.cumsum([0] + [len(group) for group in parts[:-1]])
        return np.maximum.reduceat(flat, starts)

    def peaks(self, texts: list[str | None]) -> list[float]:
        """The highest margin of any word of each text; -inf without words."""
        if self.weights is None:
            return [-np.inf] * len(texts)
        known = self._known
        if len(known) > CACHE_WORDS:
            known.clear()
        bags = [words_of(t) if t else set() for t in texts]
        new = list(set().union(*bags).difference(known))
        if new:
            known.update(zip(new, self.margins(new).tolist()))
        return [max(map(known.__getitem__, bag), default=-np.inf) for bag in bags]

    def scores(self, texts: list[str | None]) -> list[float]:
        return [NO_EVIDENCE if peak == -np.inf else float(1 / (1 + np.exp(-STEEPNESS * (peak - self.boundary))))
                for peak in self.peaks(texts)]


def support_vector(x: np.ndarray, y: np.ndarray, strength: float = 1e-4, steps: int = 3000) -> np.ndarray:
    """A linear machine with squared hinge loss, both classes weighing the same; the last weight is the bias."""
    x = np.c_[x, np.ones(len(x))]
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
    rate = 0.5 / (np.linalg.norm((x.T * share) @ x, 2) + strength)
    w = before = np.zeros(x.shape[1])
    for step in range(1, steps + 1):
        ahead = w + (step - 1) / (step + 2) * (w - before)
        short = np.maximum(0, 1 - y * (x @ ahead))
        before, w = w, ahead - rate * (strength * ahead - 2 * (x.T @ (share * y * short)))
    return w


def fit(witnesses: list[str], clean: list[str], landmarks: int = 160, rounds: int = 3, seed: int = 8) -> ToxicityModel:
    """Negative examples that the last machine finds most toxic join the next round."""
    rng = np.random.default_rng(seed)
    positive = [p for w in witnesses for p in kernel.stretches(w)]
    negative = [p for w in clean for p in kernel.stretches(w)]
    anchors = kernel.vectors(positive[:landmarks // 2])
    nearness = kernel.project(negative, anchors).max(axis=1)
    del anchors
    chosen = np.unique(np.r_[np.argsort(-nearness)[:4000], rng.choice(len(negative), min(4000, len(negative)), False)])
    marks = positive[:landmarks // 2] + [negative[i] for i in np.argsort(-nearness)[:landmarks // 2]]
    table = kernel.vectors(marks)
    values, base = np.linalg.eigh((table.T @ table).astype(float))
    keep = values > 1e-4
    whiten = base[:, keep] / np.sqrt(values[keep])
    disguised = [v for w in witnesses for v in with_insertions(w, 4, rng)]
    good = kernel.project(positive + [p for w in disguised for p in kernel.stretches(w)], table) @ whiten
    for _ in range(rounds):
        bad = kernel.project([negative[i] for i in chosen], table) @ whiten
        w = support_vector(np.r_[good, bad], np.r_[np.ones(len(good)), -np.ones(len(bad))])
        weights = (table @ (whiten @ w[:-1]).astype(np.float32))[:, None]
        worst = kernel.project(negative, weights)[:, 0]
        chosen = np.union1d(chosen, np.argsort(-worst)[:2000])
    return ToxicityModel(weights, float(w[-1]))


def best_boundary(peaks: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap that divides toxic from clean texts with the fewest errors, both kinds weighing the same."""
    order = np.argsort(peaks)
    peaks, toxic = peaks[order], toxic[order]
    missed = np.cumsum(toxic) / max(toxic.sum(), 1)
    alarms = 1 - np.cumsum(1 - toxic) / max((1 - toxic).sum(), 1)
    errors = (missed + alarms)[:-1] + np.where(np.diff(peaks) > 0, 0, 2)
    lowest = np.flatnonzero(errors <= errors.min() + 1e-12)
    at = lowest[np.argmax(np.diff(peaks)[lowest])]
    return float((peaks[at] + peaks[at + 1]) / 2)


def train(docs: DataFrame, sample_rows: int = 12_000, clean_words: int = 60_000, salt: int = 8) -> ToxicityModel:
    """Fit on documents with a text and a ``toxic`` label of 0 or 1."""
    labelled = docs.where(F.col("text").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", "text", "toxic")
    sample = bounded_sample(labelled, "doc_id", sample_rows, salt)
    words = sample.select("doc_id", "toxic", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    clean = counts.where("good > 0").orderBy(F.desc("good"), "word").limit(clean_words)
    rare = counts.where("good > 0 and bad = 0").orderBy(F.xxhash64("word")).limit(clean_words)
    toxic, harmless_texts = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    # How many times likelier a word is in a toxic text than in a clean one; insults occur in clean texts too.
    odds = (F.col("bad") + 0.1) / ((toxic or 0) + 0.1) / ((F.col("good") + 0.1) / ((harmless_texts or 0) + 0.1))
    best = Window.partitionBy("doc_id").orderBy(F.desc("evidence"), "word")
    witnesses = (words.where("toxic = 1").join(counts.withColumn("odds", odds).where(f"bad > 1 and odds > {LIKELIER}"), "word")
                 .withColumn("evidence", F.col("bad") * F.log("odds")).withColumn("place", F.row_number().over(best)).where("place = 1")
                 .groupBy("word").count().orderBy(F.desc("count"), "word").limit(sample_rows))
    found = [r.word for r in witnesses.collect()]
    harmless = sorted({r.word for r in clean.select("word").unionByName(rare.select("word")).collect()} - set(found))
    if not found or not harmless:
        return ToxicityModel(None)
    model = fit(found, harmless)

    def peaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"peak": model.peaks(list(batch["text"])), "toxic": batch["toxic"]})

    known = sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInPandas(peaks, "peak double, toxic int")
    table = known.where(F.col("peak") > -1e300).toPandas()
    model.boundary = best_boundary(table["peak"].to_numpy(), table["toxic"].to_numpy())
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and predicted for every row; texts are read whole."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.iloc[at:at + 1000]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": shared.value.scores(list(batch["text"]))})

    return (docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
