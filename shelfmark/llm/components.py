"""Connected components of a graph held in tables: union-find in bulk.

In every round each node is united with its smallest neighbour and finds its
grandparent by following the pointer twice.  Edges are then contracted onto these
representatives; edges inside one representative vanish.  The rounds end when no
edge is left, after a number of rounds that grows with the logarithm of the
longest chain.  Nothing gathers a component's members: only minima are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tables import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); a component is named by its smallest node."""
    links = scratch.store(f"{name}-links-0", edges.where("a <> b").select("a", "b"))
    labels = None
    step = 0
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        united = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")) \
            .withColumn("to", F.least("node", "to"))
        united = scratch.store(f"{name}-united-{step}", united)
        found = united.join(united.select(F.col("node").alias("to"), F.col("to").alias("top")), "to") \
            .select("node", "top")
        found = scratch.store(f"{name}-found-{step}", found)
        if labels is None:
            labels = found.withColumnRenamed("top", "component")
        else:
            labels = (labels.join(found.withColumnRenamed("node", "component"), "component", "left")
                      .select("node", F.coalesce("top", "component").alias("component")))
        labels = scratch.store(f"{name}-labels-{step}", labels)
        contracted = (links.join(found.select(F.col("node").alias("a"), F.col("top").alias("ta")), "a")
                      .join(found.select(F.col("node").alias("b"), F.col("top").alias("tb")), "b")
                      .where("ta <> tb")
                      .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct())
        links = scratch.store(f"{name}-links-{step + 1}", contracted)
        scratch.drop(f"{name}-links-{step}", f"{name}-united-{step}", f"{name}-found-{step}",
                     f"{name}-labels-{step - 1}")
        step += 1
    return labels
