"""The distributed global order must equal a plain single-partition window."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmark.operators.ordering import global_positions, ntile_of


def _rows(n, distinct_values, seed):
    rnd = random.Random(seed)
    # A third of the rows share one value, to exercise a hot tie group.
    return [(i, 7 if i % 3 == 0 else rnd.randrange(distinct_values), rnd.choice("abc"))
            for i in range(n)]


def test_positions_ranks_and_sums_match_plain_windows(spark):
    df = spark.createDataFrame(_rows(500, 40, 1), "id long, v long, g string").repartition(5)
    got = global_positions(df, [("v", False), ("id", True)], cumulate="v", rank_on="v",
                           buckets=7)
    w = Window.orderBy(F.col("v").desc(), F.col("id"))
    want = df.select("id",
                     F.row_number().over(w).alias("pos"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                     F.rank().over(Window.orderBy(F.col("v").desc())).alias("rank"),
                     F.dense_rank().over(Window.orderBy(F.col("v").desc())).alias("dense"))
    g = {r.id: (r._pos, r._cum, r._rank, r._dense, r._n, r._total) for r in got.collect()}
    total = sum(r.v for r in df.collect())
    for r in want.collect():
        assert g[r.id][:4] == (r.pos, r.cum, r.rank, r.dense)
        assert g[r.id][4:] == (500, total)


def test_grouped_positions(spark):
    df = spark.createDataFrame(_rows(300, 5, 2), "id long, v long, g string")
    got = global_positions(df, [("v", True), ("id", True)], partition_by=["g"], buckets=4)
    w = Window.partitionBy("g").orderBy("v", "id")
    want = {r.id: r.pos for r in df.select("id", F.row_number().over(w).alias("pos")).collect()}
    assert {r.id: r._pos for r in got.collect()} == want


def test_rows_of_a_null_group_and_null_values_are_numbered(spark):
    rows = [(i, None if i % 4 == 0 else i % 3, None if i % 2 else "a") for i in range(60)]
    df = spark.createDataFrame(rows, "id long, v long, g string").repartition(3)
    got = global_positions(df, [("v", True), ("id", True)], partition_by=["g"], rank_on="v", buckets=5)
    w = Window.partitionBy("g").orderBy("v", "id")
    want = df.select("id", F.row_number().over(w).alias("pos"),
                     F.rank().over(Window.partitionBy("g").orderBy("v")).alias("rank"))
    assert {(r.id, r._pos, r._rank) for r in got.collect()} == {tuple(r) for r in want.collect()}


def test_ntile_matches_sql(spark):
    for n in [1, 3, 5, 7, 13, 100]:
        df = spark.range(1, n + 1).withColumn("n", F.lit(n))
        got = [r.t for r in df.select(ntile_of(F.col("id"), F.col("n"), 5).alias("t"))
               .orderBy("id").collect()]
        want = [r.t for r in df.select(F.ntile(5).over(Window.orderBy("id")).alias("t"))
                .orderBy("id").collect()] if n else []
        assert got == want
    seven = spark.range(1, 8).withColumn("n", F.lit(7))
    assert [r.t for r in seven.select(ntile_of(F.col("id"), F.col("n"), 5).alias("t"))
            .orderBy("id").collect()] == [1, 1, 2, 2, 3, 4, 5]
