"""Sampling a corpus to target weights by iterative proportional fitting.

Tokens are counted per cell (source, language, topic).  Raking scales the cells
until the three marginals match their targets at once.  The sample holds
``budget`` tokens, by default as many as the corpus: each document gets its
cell's expected number of copies, the fraction decided by a hash of its id.
Documents of cells that need more tokens than they have are repeated, so a cell
never changes how much is kept of the others.

A caller can name the share of any source, language or topic.  The other classes divide what is
left by tempered shares, share ** ``temper``: large classes lose weight and small ones
gain it.  Every class has its own target, however small it is.  The cells are raked in Spark
by grouped sums and joins, one job a sweep.

A ``topic`` column of the documents is used if there is one.  Otherwise the genre of the text
stands in for it: table, note, article or long read.

Defined results for odd input: a null or empty text has no tokens and is
copied as often as its cell's others; null sources and languages form classes of their
own; repeated rows share one decision; an empty table gives an empty result;
columns of the input that clash with the added ones keep their values in
``sample_to_targets``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tables import Scratch, let

DIMENSIONS = ("source", "lang", "topic")
MISSING = "\0none"
SWEEPS = 50
#: Raking ends when a sweep changes no weight by more than this part.
SETTLED = 1e-4
#: Shares of some classes, by dimension and class.
Targets = Mapping[str, Mapping[str, float]]


def genre(text: Column, tokens: Column) -> Column:
    """A table has a bar for every third word at least; other texts go by their length."""
    bars = F.regexp_count(text, F.lit(r"\|"))
    return (F.when((tokens > 0) & (3 * bars >= tokens), "table")
            .when(tokens < 100, "note").when(tokens < 1000, "article").otherwise("long read"))


def class_targets(cells: DataFrame, dimension: str, named: Mapping[str, float], temper: float) -> DataFrame:
    """The tokens that each class of a dimension should have; they add up to those of the corpus."""
    classes = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
    given = F.lit(None).cast("double")
    for name, share in named.items():
        given = F.when(F.col(dimension) == name, F.lit(float(share))).otherwise(given)
    shares = classes.select(dimension, "tokens", given.alias("given"), F.pow("tokens", F.lit(temper)).alias("tempered"))
    total, rest = shares.agg(F.sum("tokens"), F.sum(F.when(F.col("given").isNull(), F.col("tempered")))).first()
    left = max(0.0, 1 - sum(named.values()))
    wanted = shares.select(dimension, F.coalesce("given", F.col("tempered") * (left / (rest or 1))).alias("share"))
    whole = wanted.agg(F.sum("share")).first()[0] or 1
    return wanted.select(dimension, (F.col("share") * (total / whole)).alias("target"))


def rake(cells: DataFrame, scratch: Scratch, temper: float, named: Targets | None = None) -> DataFrame:
    """The cell table with the ``weight`` at which its tokens meet the targets of every dimension."""
    now = cells.withColumn("weight", F.lit(1.0))
    if not cells.agg(F.sum("tokens")).first()[0]:
        return now
    targets = {d: scratch.store(f"target-{d}", class_targets(cells, d, (named or {}).get(d, {}), temper)) for d in DIMENSIONS}
    for sweep in range(SWEEPS):
        raked = now.withColumn("before", F.col("weight"))
        for d, target in targets.items():
            has = raked.groupBy(d).agg(F.sum(F.col("tokens") * F.col("weight")).alias("has"))
            factors = has.join(target, d).select(d, F.when(F.col("has") > 0, F.col("target") / F.col("has")).otherwise(1.0).alias("f"))
            raked = raked.join(factors, d).withColumn("weight", F.col("weight") * F.col("f")).drop("f")
        now = scratch.store(f"sweep-{sweep}", raked)
        scratch.drop(f"sweep-{sweep - 1}")
        moved = now.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.greatest("before", F.lit(1e-12)))).first()[0]
        now = now.drop("before")
        if moved < SETTLED:
            break
    scratch.drop(*[f"target-{d}" for d in DIMENSIONS])
    return now


def _with_cells(docs: DataFrame) -> DataFrame:
    """The document as a struct, its token count and its class in each dimension."""
    text = F.coalesce(F.col("text"), F.lit(""))
    own = F.coalesce(F.col("topic").cast("string"), F.lit(MISSING)) if "topic" in docs.columns else None
    measured = let(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
                   lambda n: F.struct(n.alias("tokens"), (genre(text, n) if own is None else own).alias("topic")))
    return docs.select(
        F.struct("*").alias("_doc"), measured.alias("_m"),
        F.coalesce(F.col("source"), F.lit(MISSING)).alias("source"),
        F.coalesce(F.col("lang"), F.lit(MISSING)).alias("lang"),
    ).select("_doc", "source", "lang", "_m.topic", "_m.tokens")


def mixing_plan(docs: DataFrame, temper: float = 0.9, salt: int = 9, budget: int | None = None,
                targets: Targets | None = None) -> DataFrame:
    """Every document with its cell, ``weight``, ``expected_copies`` and ``copies``.

    ``targets`` names shares of classes, such as ``{"lang": {"de": 0.3}}``.  The row itself stays
    in the struct ``_doc``.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    cells = scratch.store("cells", _with_cells(docs).groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    total = cells.agg(F.sum("tokens")).first()[0]
    weights = rake(cells, scratch, temper, targets).drop("tokens")
    scale = 1.0 if budget is None or not total else budget / total
    chance = F.pmod(F.xxhash64(F.col("_doc.doc_id"), F.lit(salt)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (_with_cells(docs).join(weights, list(DIMENSIONS), "left")
            .withColumn("expected_copies", F.col("weight") * scale)
            .withColumn("copies", F.floor(F.col("expected_copies") + chance).cast("int")))


def sample_to_targets(docs: DataFrame, temper: float = 0.9, salt: int = 9, budget: int | None = None,
                      targets: Targets | None = None) -> DataFrame:
    """The sampled documents with their own columns, one row per copy."""
    plan = mixing_plan(docs, temper, salt, budget, targets)
    return plan.select("_doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_doc.*")
