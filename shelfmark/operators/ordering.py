"""Positions, running sums, ranks and tiles over a global order, without one task.

A window with no ``partitionBy`` (or one over a few huge groups) makes Spark
move every row to a single task.  Pareto classes, RFM quintiles, product
ranks and exact percentiles all need such global orders, so this module
computes them in three distributed steps:

1. Range-partition the rows on the full sort key (group columns, the order
   columns, then a unique tie-breaker).  Each range partition is a bucket
   whose rows all precede the next bucket's rows.  Because the key is unique,
   buckets stay balanced even when one value is shared by many rows.
2. Number and cumulate rows inside each bucket with an ordinary window
   partitioned by the bucket.
3. Aggregate each bucket to one row (count, sum, distinct values, first and
   last value), prefix-sum those few rows per group, and join the offsets
   back.  The bucket table has at most ``buckets + groups`` rows.

The locally numbered rows are materialised once with a reliable
``checkpoint()`` in the shared checkpoint folder before the bucket table is
derived from them.  Range bounds are sampled at run time, so two separate
evaluations could place a row in different buckets; reading one stored copy
for both the offsets and the rows keeps them consistent, also when tasks or
executors are lost and rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import shared_dir

Order = Sequence[tuple[str, bool]]  # (column, ascending)


def _sort_exprs(order: Order) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def local_numbering(df: DataFrame, order: Order, *, partition_by: Sequence[str] = (),
                    cumulate: str | None = None, rank_on: str | None = None,
                    buckets: int = 8) -> DataFrame:
    """Step 1 and 2: range buckets on the full sort key and numbering inside each bucket."""
    groups = list(partition_by)
    sort = [F.col(g).asc() for g in groups] + _sort_exprs(order)
    nb = buckets
    ranged = df.repartitionByRange(nb, *sort).withColumn("_bucket", F.spark_partition_id())
    local_w = Window.partitionBy("_bucket", *groups).orderBy(*_sort_exprs(order))
    cols = {"_lpos": F.row_number().over(local_w)}
    if cumulate:
        cols["_lcum"] = F.sum(cumulate).over(local_w.rowsBetween(Window.unboundedPreceding, 0))
    if rank_on:
        rank_dir = _sort_exprs(order)[:1]
        value_w = Window.partitionBy("_bucket", *groups).orderBy(*rank_dir)
        cols["_lrank"] = F.rank().over(value_w)
        cols["_ldense"] = F.dense_rank().over(value_w)
    local = ranged.withColumns(cols)
    return local


def _join_with_nulls(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, so that rows of a NULL group find their offsets."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])


def global_positions(df: DataFrame, order: Order, *, partition_by: Sequence[str] = (),
                     cumulate: str | None = None, rank_on: str | None = None,
                     buckets: int | None = None) -> DataFrame:
    """Add ``_pos``, ``_n`` and optionally ``_cum``/``_total`` and ``_rank``/``_dense``.

    ``order`` must end in a column that makes the order total (an id); rows are
    numbered 1..n within each ``partition_by`` group in that order.
    ``cumulate`` names a column whose running sum (this row included) becomes
    ``_cum`` and whose group total becomes ``_total``.  ``rank_on`` names the
    leading order column; ``_rank`` is its rank with gaps and ``_dense`` its
    rank without gaps, both in the direction of ``order``.
    """
    spark = df.sparkSession
    nb = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)

    local = local_numbering(df, order, partition_by=groups, cumulate=cumulate, rank_on=rank_on,
                            buckets=nb)
    shared_dir(spark)
    local = local.checkpoint(eager=True)

    aggs = [F.count(F.lit(1)).alias("_bn")]
    if cumulate:
        aggs.append(F.sum(cumulate).alias("_bs"))
    if rank_on:
        aggs += [F.max("_ldense").alias("_bd"),
                 F.min_by(rank_on, "_lpos").alias("_vfirst"),
                 F.max_by(rank_on, "_lpos").alias("_vlast"),
                 F.max("_lrank").alias("_lastrank")]
    stats = local.groupBy("_bucket", *groups).agg(*aggs)

    gw = Window.partitionBy(*groups).orderBy("_bucket")
    before = gw.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    scols = {"_off": F.coalesce(F.sum("_bn").over(before), F.lit(0)),
             "_n": F.sum("_bn").over(whole)}
    if cumulate:
        scols["_soff"] = F.sum("_bs").over(before)
        scols["_total"] = F.sum("_bs").over(whole)
    if rank_on:
        shared = F.coalesce(F.lag("_vlast").over(gw).eqNullSafe(F.col("_vfirst")), F.lit(False))
        scols["_shared"] = shared.cast("long")
    stats = stats.withColumns(scols)
    if rank_on:
        upto = gw.rowsBetween(Window.unboundedPreceding, 0)
        stats = stats.withColumn(
            "_doff", F.coalesce(F.sum("_bd").over(before), F.lit(0)) - F.sum("_shared").over(upto))
        # Global first position of each value seen at a bucket edge.
        edges = (stats.select(*groups, F.col("_vfirst").alias("_v"), (F.col("_off") + 1).alias("_p"))
                 .unionByName(stats.select(*groups, F.col("_vlast").alias("_v"),
                                           (F.col("_off") + F.col("_lastrank")).alias("_p")))
                 .groupBy(*groups, "_v").agg(F.min("_p").alias("_fp")))
        stats = _join_with_nulls(stats, edges.withColumnRenamed("_v", "_vfirst"), [*groups, "_vfirst"], "left")

    out = _join_with_nulls(local, stats, ["_bucket", *groups], "inner")
    final = {"_pos": F.col("_off") + F.col("_lpos")}
    if cumulate:
        final["_cum"] = F.coalesce(F.col("_soff"), F.lit(0)) + F.col("_lcum")
    if rank_on:
        final["_rank"] = F.when(F.col(rank_on).eqNullSafe(F.col("_vfirst")), F.col("_fp")) \
            .otherwise(F.col("_off") + F.col("_lrank"))
        final["_dense"] = F.col("_doff") + F.col("_ldense")
    out = out.withColumns(final)
    keep = [c for c in df.columns] + ["_pos", "_n"]
    if cumulate:
        keep += ["_cum", "_total"]
    if rank_on:
        keep += ["_rank", "_dense"]
    return out.select(*keep)


def ntile_of(pos: Column, n: Column, k: int) -> Column:
    """NTILE(k) from a 1-based position among n rows.

    The first (n mod k) tiles hold one extra row, as SQL's NTILE does.
    """
    q = F.floor(n / F.lit(k)).cast("long")
    r = n - q * F.lit(k)
    big = q + 1
    first_part = r * big
    return F.when(pos <= first_part, F.floor((pos - 1) / big) + 1) \
        .otherwise(r + F.floor((pos - first_part - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")
