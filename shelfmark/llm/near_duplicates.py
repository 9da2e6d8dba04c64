"""Near-duplicate documents: SuperMinHash bands, exact verification, union-find.

Two documents are linked when their sets of 5-word shingles have a Jaccard
similarity of 0.75 or more; a group is everything reachable over links, and its
smallest doc_id stays.

How it scales: documents with equal sets count as one from the start.  The others
meet in band buckets.  Within a bucket nobody is compared with everybody: each
document is first checked against one leader of its buckets, the one whose
sketch is nearest, and groups are formed.  A second round with other leaders
follows.  Documents that share a bucket and are still in different groups are then
paired by their rarest shingles, behind filters on set sizes, sketches and parity bits.
Every link is confirmed on the full sets.

Bands of 4 slots out of 128 miss a pair at 0.75 with a probability of 5 in a million.

Defined results for odd input: a null text, or one without words, has an empty
set, is linked with nothing and stays; a text under 5 words is one shingle;
repeated texts are one group; an empty table gives an empty result; other columns
of the input are carried along by ``drop_near_duplicates`` untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm import superminhash
from shelfmark.llm.components import connected_components
from shelfmark.llm.tables import Scratch

BAND_ROWS = 4
#: 100 * shared shingles must reach this many times the size of the union.
SIMILAR = 75
#: Differing sketch bits allowed: 5 standard deviations above those expected at 0.75.
SKETCH_BITS = 36
TEXTS_AT_ONCE = 1000
LEADER_ROUNDS = 2

MARKS = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = superminhash.WordHashes()
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            sizes, keys, bands, sketches = [], [], [], []
            for text in batch.column("text"):
                found = superminhash.shingles(text.as_py(), hashes)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                slots = superminhash.signature(found) if len(found) else None
                bands.append([] if slots is None else superminhash.bands(slots, BAND_ROWS))
                sketches.append([] if slots is None else superminhash.sketch(slots))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = superminhash.WordHashes()
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            sets = [superminhash.shingles(text.as_py(), hashes) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([superminhash.parity(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "shingles", "parity"])


def _differing_bits(name: str = "sketch", bits: int = superminhash.SLOTS) -> Column:
    return sum((F.bit_count(F.col(f"x.{name}")[i].bitwiseXOR(F.col(f"y.{name}")[i])) for i in range(bits // 64)), F.lit(0))


def _promising() -> Column:
    """Sizes and sketches of x and y allow the similarity."""
    small, large = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    return (100 * small >= SIMILAR * large) & (_differing_bits() <= SKETCH_BITS)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
            .where(100 * shared >= SIMILAR * (F.size("sa") + F.size("sb") - shared)).select("a", "b"))


def _leader_pairs(buckets: DataFrame, salt: int) -> DataFrame:
    """Each document with the nearest leader of its buckets that is in another group."""
    order = F.xxhash64("doc_id", F.lit(salt)) if salt else F.col("doc_id")
    leaders = buckets.groupBy("band").agg(F.min(F.struct(order.alias("o"), "doc_id", "group", "n_shingles", "sketch"))
                                          .alias("l")).select("band", "l.*")
    near = buckets.alias("x").join(leaders.alias("y"), F.col("x.band") == F.col("y.band")) \
        .where((F.col("x.group") != F.col("y.group")) & _promising())
    return (near.groupBy(F.col("x.doc_id").alias("a"))
            .agg(F.min(F.struct(_differing_bits().alias("bits"), F.col("y.doc_id").alias("b"))).alias("n"))
            .select("a", "n.b"))


def _crossing_pairs(buckets: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Promising pairs among the documents that share a bucket but not a group.

    Two similar sets share so much that their rarest shingles cannot all differ: with
    an overlap of k or more, the first n - k + 1 shingles of both, rarest first, have one
    in common.  Only pairs that meet there are made, and of those only pairs whose parity
    bits differ in no more places than similar sets have shingles of their own.  Neither
    filter loses a link.
    """
    mixed = buckets.groupBy("band").agg(F.min("group").alias("lo"), F.max("group").alias("hi")) \
        .where("lo <> hi").select("band")
    open_ = buckets.join(mixed, "band", "left_semi").drop("band").dropDuplicates(["doc_id"])
    open_ = open_.join(sets, "doc_id").dropDuplicates(["doc_id"])
    items = open_.select("doc_id", "group", F.explode("shingles").alias("shingle"))
    spread = items.groupBy("shingle").agg(F.count(F.lit(1)).alias("found"), F.min("group").alias("lo"),
                                          F.max("group").alias("hi"))
    rarest = Window.partitionBy("doc_id").orderBy("found", "shingle")
    n = F.col("n_shingles")
    first = (items.drop("group").join(spread, "shingle").withColumn("place", F.row_number().over(rarest))
             .join(open_, "doc_id").where((F.col("place") <= n - F.ceil(n * SIMILAR / 100) + 1) & (F.col("lo") < F.col("hi")))
             .select("shingle", "place", "doc_id", "group", "n_shingles", "sketch", "parity"))
    first = scratch.store("rarest", first)
    both = F.col("x.n_shingles") + F.col("y.n_shingles")
    overlap = F.ceil(both * SIMILAR / (100 + SIMILAR))
    alike = _differing_bits("parity", superminhash.PARITY_BITS) <= both - 2 * overlap
    early = [F.col(f"{side}.place") <= F.col(f"{side}.n_shingles") - overlap + 1 for side in "xy"]
    return (first.alias("x").join(first.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                                  & (F.col("x.group") < F.col("y.group")) & early[0] & early[1] & _promising() & alike)
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())


def find_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document."""
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    marks = scratch.store("marks", docs.select("doc_id", "text").mapInArrow(_mark, MARKS))
    firsts = scratch.store("firsts", marks.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first")))
    different = marks.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    postings = different.select(F.explode("bands").alias("band"), "doc_id", "n_shingles", "sketch",
                                F.col("doc_id").alias("group"))
    repeated = postings.groupBy("band").count().where("count > 1").select("band")
    buckets = scratch.store("buckets-0", postings.join(repeated, "band", "left_semi"))
    involved = buckets.select("doc_id").distinct()
    sets = scratch.store("sets", docs.select("doc_id", "text").join(involved, "doc_id", "left_semi")
                         .mapInArrow(_sets, "doc_id long, shingles array<long>, parity array<long>"))

    links = None
    groups = None
    for step in range(LEADER_ROUNDS + 1):
        pairs = _leader_pairs(buckets, step) if step < LEADER_ROUNDS else _crossing_pairs(buckets, sets, scratch)
        new = scratch.store(f"confirmed-{step}", _confirmed(pairs, sets))
        links = new if links is None else links.unionByName(new)
        if step and new.isEmpty():
            continue
        groups = connected_components(links, scratch, f"groups-{step}")
        if step < LEADER_ROUNDS:
            regrouped = (buckets.drop("group").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                         .withColumn("group", F.coalesce("component", "doc_id")).drop("component"))
            buckets = scratch.store(f"buckets-{step + 1}", regrouped)
            scratch.drop(f"buckets-{step}")
    scratch.drop("sets", "rarest")
    smallest = (firsts.join(groups.withColumnRenamed("node", "first"), "first", "left")
                .select("set_key", F.coalesce("component", "first").alias("component_id")))
    return (marks.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(smallest, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with its own columns."""
    repeated = find_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
