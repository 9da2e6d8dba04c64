"""Nearest neighbours by cosine: a neighbour graph from NN-descent and greedy search on it.

Building: rows start with neighbours from blocks of rows that lie close in a random
projection.  Then, round after round, a row's neighbours meet at that row and are
compared with each other (neighbours of neighbours), and every row keeps its best ``LINKS``.
Searching: a query starts from its own neighbours and keeps expanding the best
rows it has not expanded yet.  Vectors travel as signed bytes; the final candidates are
scored in double precision on the original vectors.

Equal vectors are one row of the graph, so thousands of copies cost nothing; the copies with the
smallest ids come back in the result.

Defined results for odd input: vectors that are null, empty, zero, or hold a null
or non-finite component take no part; ties go to the smaller vec_id; with fewer candidates than asked for, all
are returned; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.tables import Scratch

LINKS = 24
BLOCK = 512
STARTS = 2
ROUNDS = 5
#: Members of one meeting that are compared with each other at a time.
MEETING = 64
OFFERS = 6
SEARCH_ROUNDS = 4
WIDTH = 200
FOUND = "id long, other long, score float"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): vectors with finite numbers only and a length above zero."""
    v = F.col("embedding").cast("array<double>")
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", v.alias("v")).where(F.col("v").isNotNull()).where(F.size("v") > 0)
            .where(whole).where(F.exists("v", lambda x: x != 0)))


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vectors as signed bytes, and their places along random directions."""
    for batch in batches:
        v = np.stack(batch["v"].to_numpy())
        v = v / np.abs(v).max(axis=1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        codes = np.round(v / np.abs(v).max(axis=1, keepdims=True) * 127).astype(np.int8)
        along = v @ np.random.default_rng(5).standard_normal((v.shape[1], STARTS))
        yield pd.DataFrame({"id": batch["vec_id"], "code": [c.tobytes() for c in codes], "along": list(along)})


def _unit(codes: pd.Series) -> np.ndarray:
    v = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float32)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _best_pairs(ids: np.ndarray, v: np.ndarray, count: int, floor: np.ndarray | None = None) -> pd.DataFrame:
    """For each row its ``count`` nearest others, where nearer than its ``floor``."""
    near = v @ v.T
    np.fill_diagonal(near, -2)
    count = min(count, len(ids) - 1)
    other = np.argpartition(-near, count - 1, axis=1)[:, :count]
    score = np.take_along_axis(near, other, 1)
    good = score > (-2 if floor is None else floor[:, None])
    row, column = np.nonzero(good)
    return pd.DataFrame({"id": ids[row], "other": ids[other[row, column]], "score": score[row, column]})


def _block_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.iloc[at:at + BLOCK]
            if len(part) > 1:
                yield _best_pairs(part["id"].to_numpy(), _unit(part["code"]), LINKS)


def _meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Members arrive sorted by meeting; large meetings and batch ends split them into smaller ones."""
    for batch in batches:
        v, ids, floor = _unit(batch["code"]), batch["id"].to_numpy(), batch["floor"].to_numpy()
        cuts = np.flatnonzero(np.diff(batch["at"].to_numpy())) + 1
        edges = np.r_[0, cuts, len(batch)]
        found = [_best_pairs(ids[a:b], v[a:b], OFFERS, floor[a:b]) for start, end in zip(edges, edges[1:])
                 for a in range(start, end, MEETING) for b in [min(a + MEETING, end)] if b - a > 1]
        if found:
            yield pd.concat(found).groupby(["id", "other"], as_index=False).first()


def _best_links(found: DataFrame) -> DataFrame:
    """(id, links): the best ``LINKS`` different others of each row."""
    ranked = F.sort_array(F.collect_set(F.struct("score", "other")), asc=False)
    return (found.groupBy("id", "other").agg(F.max("score").alias("score"))
            .groupBy("id").agg(F.slice(ranked, 1, LINKS).alias("links")))


def _linked(graph: DataFrame) -> DataFrame:
    return graph.select("id", F.explode("links").alias("l")).select("id", F.col("l.other").alias("other"),
                                                                     F.col("l.score").alias("score"))


def build_graph(points: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, links) over ``points`` (id, code, along)."""
    starts = [points.repartitionByRange(F.col("along")[i], F.col("id")).sortWithinPartitions(F.col("along")[i], "id")
              .select("id", "code").mapInPandas(_block_neighbours, FOUND) for i in range(STARTS)]
    found = starts[0]
    for start in starts[1:]:
        found = found.unionByName(start)
    graph = scratch.store("graph-0", _best_links(found))
    for step in range(1, ROUNDS + 1):
        links = _linked(graph).select("id", "other")
        members = (links.select(F.col("id").alias("at"), F.col("other").alias("id"))
                   .unionByName(links.select(F.col("other").alias("at"), "id"))).distinct()
        known = points.select("id", "code").join(
            graph.select("id", F.when(F.size("links") >= LINKS, F.element_at("links", -1)["score"])
                         .otherwise(F.lit(-2.0)).cast("float").alias("floor")), "id")
        better = (members.join(known, "id").repartition("at").sortWithinPartitions("at", F.xxhash64("id", F.lit(step)))
                  .select("at", "id", "code", "floor").mapInPandas(_meet, FOUND))
        graph = scratch.store(f"graph-{step}", _best_links(_linked(graph).unionByName(better)))
        scratch.drop(f"graph-{step - 1}")
    return graph


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for query, code, floor, others, codes in zip(batch["query"], batch["qcode"], batch["floor"], batch["others"], batch["codes"]):
            score = _unit(codes) @ _unit([code])[0]
            good = score > floor
            found.append(pd.DataFrame({"query": query, "id": np.asarray(others)[good], "score": score[good]}))
        if found:
            yield pd.concat(found).drop_duplicates(["query", "id"])


def search(graph: DataFrame, points: DataFrame, queries: DataFrame, scratch: Scratch) -> DataFrame:
    """(query, id, score, done): the ``WIDTH`` best rows found for each id in ``queries``."""
    links = _linked(graph).select("id", "other")
    both = links.unionByName(links.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct()
    members = F.collect_list(F.struct("other", "code"))
    part = F.pmod(F.xxhash64("other"), F.lit(1 << 20)) % F.greatest(F.lit(1), F.ceil(F.col("n") / (4 * MEETING)))
    sizes = both.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    stars = scratch.store("stars", both.join(sizes, "id").withColumn("part", part)
                          .join(points.select(F.col("id").alias("other"), "code"), "other")
                          .groupBy("id", "part").agg(members.alias("m"))
                          .select("id", F.col("m.other").alias("others"), F.col("m.code").alias("codes")))
    codes = points.select(F.col("id").alias("query"), F.col("code").alias("qcode"))
    asked = scratch.store("asked", queries.select(F.col("id").alias("query")).join(codes, "query"))
    pool = asked.select("query", F.col("query").alias("id"), F.lit(1.0).cast("float").alias("score"), F.lit(False).alias("done"))
    for step in range(SEARCH_ROUNDS + 1):
        floor = pool.groupBy("query").agg(F.when(F.count(F.lit(1)) >= WIDTH, F.min("score")).otherwise(F.lit(-2.0))
                                          .cast("float").alias("floor"))
        next_ = (pool.where(~F.col("done")).select("query", "id").join(asked, "query").join(floor, "query")
                 .join(stars, "id").select("query", "qcode", "floor", "others", "codes"))
        new = next_.mapInPandas(_expand, "query long, id long, score float").withColumn("done", F.lit(False))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        merged = (pool.withColumn("done", F.lit(True)).unionByName(new).groupBy("query", "id")
                  .agg(F.max("score").alias("score"), F.max("done").alias("done"))
                  .withColumn("place", F.row_number().over(best)).where(F.col("place") <= WIDTH).drop("place"))
        pool = scratch.store(f"pool-{step}", merged)
        scratch.drop(f"pool-{step - 1}")
    return pool


def cosine(a: Column, b: Column) -> Column:
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score: the ``count`` nearest found of each query row."""
    scratch = Scratch(vectors.sparkSession, "neighbours")
    rows = scratch.store("rows", usable(vectors))
    copies = Window.partitionBy("v").orderBy("vec_id")
    first = rows.groupBy("v").agg(F.min("vec_id").alias("id"))
    points = scratch.store("points", first.select(F.col("id").alias("vec_id"), "v")
                           .mapInPandas(_packed, "id long, code binary, along array<double>"))
    few = scratch.store("copies", rows.withColumn("place", F.row_number().over(copies))
                        .where(F.col("place") <= count + 1).join(first, "v").select("id", "vec_id", "v"))
    queries = scratch.store("queries", rows.where(is_query).join(first, "v").select("vec_id", "id", "v"))
    graph = build_graph(points, scratch)
    pool = search(graph, points, queries.select("id").distinct(), scratch)
    found = (queries.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query"), F.col("v").alias("qv"))
             .join(pool.select("query", "id"), "query").join(few, "id").where("vec_id <> query_id")
             .select("query_id", "vec_id", cosine(F.col("qv"), F.col("v")).alias("score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
