"""Language identification: known words first, then shorter and shorter n-grams.

A word the model knows scores with its log frequency in each language.  An
unknown word backs off to its character n-grams: the longest known n-gram at each position
speaks for it, from ``MAX_GRAM`` characters down to one, weighted less than a
whole word.  A text's scores are summed over its words and turned into
probabilities.

The model is fitted on a bounded, hash-chosen sample of labelled documents
(``sample_rows``) and keeps about ``max_words`` words and ``max_grams`` n-grams, so its size does
not grow with the corpus and it can travel to every task.  Sample, words and n-grams are
shared out equally among the languages, so that a rare one is learned in a corpus of any size.

Defined results for odd input: a null text, or one without a letter, is
``und`` with score 0; training rows with a null text or label are left out;
ties go to the language that sorts first; repeated rows are each labelled;
without any training rows every text is ``und``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
#: The same words in Spark's regular expressions.
SPARK_WORD = r"\p{L}+"
MAX_GRAM = 4
CACHE_WORDS = 400_000


def grams_of(word: Column) -> Column:
    """All n-grams of a word with its ends marked."""
    marked = F.concat(F.lit("^"), word, F.lit("$"))
    by_size = [F.when(F.length(marked) >= n, F.transform(
        F.sequence(F.lit(1), F.length(marked) - n + 1), lambda i, n=n: F.substr(marked, i, F.lit(n))))
        .otherwise(F.array().cast("array<string>")) for n in range(1, MAX_GRAM + 1)]
    return F.concat(*by_size)


@dataclass
class LanguageModel:
    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    _cache: dict[str, int] = field(default_factory=dict, repr=False)
    _rows: list[np.ndarray] = field(default_factory=list, repr=False)

    def word_scores(self, word: str) -> np.ndarray:
        """Log-frequency advantage of each language for one word."""
        known = self.words.get(word)
        if known is not None:
            return known
        marked, total, found = f"^{word}$", np.zeros(len(self.languages)), 0
        for i in range(len(marked)):
            for n in range(min(MAX_GRAM, len(marked) - i), 0, -1):
                scores = self.grams.get(marked[i:i + n])
                if scores is not None:
                    total += scores * (n / MAX_GRAM)
                    found += 1
                    break
        return total / (found or 1) / 2

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = Counter(WORD.findall(text.lower())) if text and self.languages else Counter()
        # Python's word characters include number signs such as \u00bd and \u2460, which are no letters.
        for word in [w for w in counts if not w.isalpha()]:
            times = counts.pop(word)
            for part in "".join(c if c.isalpha() else " " for c in word).split():
                counts[part] += times
        if not counts:
            return UNDETERMINED, 0.0
        if len(self._cache) > CACHE_WORDS:
            self._cache.clear()
            self._rows.clear()
        places = []
        for word in counts:
            at = self._cache.get(word)
            if at is None:
                at = self._cache[word] = len(self._rows)
                self._rows.append(self.word_scores(word))
            places.append(at)
        rows = self._rows
        scores = np.fromiter(counts.values(), float, len(counts)) @ np.array([rows[p] for p in places])
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum(scores - scores[best], -700)).sum())

    def __getstate__(self):
        return {"languages": self.languages, "words": self.words, "grams": self.grams, "_cache": {}, "_rows": []}


def _advantages(counts: pd.DataFrame, key: str, languages: list[str]) -> dict[str, np.ndarray]:
    """Per key: smoothed log frequency in each language, less the mean over languages."""
    table = (counts.pivot_table(index=key, columns="lang", values="n", aggfunc="sum", fill_value=0)
             .reindex(columns=languages, fill_value=0))
    n = table.to_numpy(float)
    logs = np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * len(n)))
    logs -= logs.mean(axis=1, keepdims=True)
    return dict(zip(table.index, logs))


def _most_frequent(counts: DataFrame, key: str, each: int) -> DataFrame:
    """The counts in every language of what is among the ``each`` most frequent of any language."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), key))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= max(each, 1)).select(key).distinct()
    return counts.join(top, key, "left_semi")


def train(docs: DataFrame, sample_rows: int = 8_000, max_words: int = 60_000, max_grams: int = 60_000,
          salt: int = 10) -> LanguageModel:
    """Fit on documents with a text and a ``lang``."""
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})

    place = F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample_rows / len(sizes) / n)])
    sample = labelled.where(place < F.element_at(shares, F.col("lang")))
    found = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(SPARK_WORD), F.lit(0))).alias("word"))
    per_word = found.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    per_gram = (per_word.select("lang", "n", F.explode(grams_of("word")).alias("gram"))
                .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    words = _most_frequent(per_word, "word", max_words // len(languages)).toPandas()
    grams = _most_frequent(per_gram, "gram", max_grams // len(languages)).toPandas()
    return LanguageModel(languages, _advantages(words, "word", languages), _advantages(grams, "gram", languages))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for every row; texts are read whole."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found],
                                "score": [x[1] for x in found]})

    return docs.select("doc_id", "text").mapInPandas(label, "doc_id long, lang_pred string, score double")
