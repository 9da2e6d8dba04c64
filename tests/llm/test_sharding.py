"""Shard placement by jump hashing and the stored shards."""

import numpy as np
from pyspark.sql import functions as F

from shelfmark.llm import sharding


def test_placement_moves_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 1 << 62, 50_000)
    before = sharding.jump_hash(keys, 1)
    assert not before.any()
    for shards in range(2, 40):
        after = sharding.jump_hash(keys, shards)
        moved = after != before
        assert (after[moved] == shards - 1).all() and abs(moved.mean() - 1 / shards) < 0.01
        before = after
    assert np.bincount(before).std() < 60


def test_placement_equals_one_draw_at_a_time():
    def one(key, shards):
        b, j = -1, 0
        while j < shards:
            b = j
            key = (key * 2862933555777941757 + 1) % 2 ** 64
            j = int((b + 1) * (2 ** 31 / ((key >> 33) + 1)))
        return b

    keys = [0, 1, 42, 256, 2 ** 63 - 1, -1, -(2 ** 63)]
    for shards in (1, 2, 24, 1000):
        assert sharding.jump_hash(np.array(keys, np.int64), shards).tolist() == [one(k % 2 ** 64, shards) for k in keys]


def test_stored_shards_hold_every_row_once(spark, tmp_path):
    # Repeated rows, null keys and texts, and an extra column whose name clashes.
    rows = [(i % 700 if i % 9 else None, f"text {i % 50}" if i % 7 else None, "mine") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(5)
    stored = sharding.write_shards(docs, str(tmp_path / "shards"))
    assert stored.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).isEmpty() and stored.count() == 2000
    slots = stored.groupBy("shard").agg(F.min("slot").alias("low"), F.max("slot").alias("high"),
                                        F.count_distinct("slot").alias("different"), F.count("*").alias("n"))
    assert slots.where("low != 0 or high != n - 1 or different != n").isEmpty()
    assert stored.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n > 1").isEmpty()


def test_an_empty_table_gives_empty_shards(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.write_shards(docs, str(tmp_path / "none")).isEmpty()
