"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule; a policy is a named set of rules, applied later
as a bit mask, so changing a policy never reads the texts again.  ``ablations``
shows what each rule of a policy decides alone.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.

Defined results for odd input: a null or empty text has no words and all
measurements 0, so it fails ``too_few_words``; repeated rows are each measured;
an empty table gives an empty ledger; other columns of the input are carried
along by ``apply_policy`` untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tables import WORD_SPACE, let

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

#: Rule name -> condition that marks a document as failing, in bit order.  New rules go last.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeats_itself": "100 * n_repeat_words > 30 * n_words",
    "mostly_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

#: Policy version -> the rules it applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeats_itself"),
    "v1": ("too_few_words", "repeats_itself", "mostly_symbols", "repeated_lines", "word_length"),
}


def repeated_words(words: Column) -> Column:
    """Words lying in ``WINDOW``-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash of their words' hashes.  Repeated
    windows are found by sorting (hash, position) and looking at neighbours;
    each then adds the words up to the next repeated window.
    """
    def covered(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            twice = F.filter(s, lambda x, k: (F.get(s, k - 1)["h"].eqNullSafe(x["h"]))
                             | (F.get(s, k + 1)["h"].eqNullSafe(x["h"])))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        def total(p: Column) -> Column:
            steps = F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")) \
            .otherwise(let(let(by_hash, positions), total))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")) \
        .otherwise(let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), covered))


def measurements(text: Column) -> Column:
    """All measurements of one text as a struct of longs; the text is split once."""
    def of(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"))

    parts = F.struct(
        F.array_remove(F.split(text, WORD_SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return let(parts, of)


def failure_bits(rules: dict[str, str] = RULES) -> Column:
    """Bit i is set when rule i fails; reads the measurements' columns."""
    failed = None
    for i, condition in enumerate(rules.values()):
        bit = F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
        failed = bit if failed is None else failed.bitwiseOR(bit)
    return failed


def build_ledger(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """doc_id, every measurement, and ``failed``: bit i is set when rule i fails."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", measurements(text).alias("m")).select("doc_id", "m.*")
            .withColumn("failed", failure_bits(rules)))


def policy_mask(policy: str, rules: dict[str, str] = RULES) -> int:
    names = list(rules)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def apply_policy(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass, with their own columns only.

    The ledger is computed on the row itself, so keeping a document needs no join.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select(F.struct("*").alias("_doc"), measurements(text).alias("_m")).select("_doc", "_m.*")
            .withColumn("failed", failure_bits()).where(passes(policy)).select("_doc.*"))


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: documents failing it, and those only it rejects."""
    mask = policy_mask(policy)
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
        for rule in POLICIES[policy]]))
    fails = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (counts.withColumn("r", rules).groupBy("r.rule")
            .agg(F.sum(F.when(fails, F.col("count")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this_rule")))
