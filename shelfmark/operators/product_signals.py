"""What moves a product's sales: lasting changes of level, and its price."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.forecast import month_number, month_text

SHORTEST_RUN = 3
DRIFT = 0.012


def level_changes(series: list[float]) -> list[int]:
    """Where a series moves to a new level: the first entry of each run but the first.

    Runs have at least three entries.  The split minimises the squared differences from the runs' means plus
    3 ln(n) V for each change, V being half the mean squared step.  Equal costs: fewer, then earlier changes.
    """
    n = len(series)
    if n < 2 * SHORTEST_RUN:
        return []
    noise = sum((a - b) ** 2 for a, b in zip(series, series[1:])) / (n - 1) / 2
    change = 3 * math.log(n) * noise
    rounding = 1e-12 * sum(x * x for x in series)

    def spread(start: int, end: int) -> float:
        mean = sum(series[start:end]) / (end - start)
        return sum((x - mean) ** 2 for x in series[start:end])

    cost = {(i, j): spread(i, j) for i in range(n) for j in range(i + SHORTEST_RUN, n + 1)}
    # best[runs][i]: lowest cost of the entries from i on, split into that many runs.
    best = [{n: 0.0}]
    for runs in range(1, n // SHORTEST_RUN + 1):
        before = best[-1]
        best.append({i: min(options) for i in range(n) if (options := [
            cost[i, j] + before[j] for j in range(i + SHORTEST_RUN, n + 1) if j in before])})
    totals = [found[0] + change * runs for runs, found in enumerate(best[1:]) if 0 in found]
    runs = next(r for r, total in enumerate(totals, 1) if math.isclose(total, min(totals), rel_tol=1e-9, abs_tol=rounding))
    at, changes = 0, []
    for left in range(runs - 1, 0, -1):
        at = next(j for j in range(at + SHORTEST_RUN, n) if j in best[left] and math.isclose(
            cost[at, j] + best[left][j], best[left + 1][at], rel_tol=1e-9, abs_tol=rounding))
        changes.append(at)
    return changes


def sales_change_points(delivered_sales: DataFrame) -> DataFrame:
    """The months in which a product's share of all units moved to a lasting new level.

    Sales are summed per product and month in Spark; each product's short series is then split on its own.
    """
    month = month_number(F.col("order_date"))
    sold = delivered_sales.groupBy("product_id", month.alias("t")).agg(F.sum("quantity").alias("units"))
    months = sold.groupBy("t").agg(F.sum("units").alias("total")).where("total > 0")
    calendar = months.agg(F.array_sort(F.collect_list(F.struct("t", "total")))).scalar()
    every = sold.select("product_id").distinct().select("product_id", F.explode(calendar).alias("m"))
    share = F.coalesce("units", F.lit(0)) / F.col("m.total")
    entry = F.struct("t", month_text(F.col("t")).alias("month"), share.alias("share"))
    series = (every.select("product_id", "m", "m.t").join(sold, ["product_id", "t"], "left")
              .groupBy("product_id").agg(F.array_sort(F.collect_list(entry)).alias("s"))
              .select("product_id", F.col("s.month").alias("months"), F.col("s.share").alias("shares")))

    def changes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for product_id, months, shares in frame.itertuples(index=False):
                shares = list(shares)
                borders = [0, *level_changes(shares), len(shares)]
                means = [sum(shares[a:b]) / (b - a) for a, b in zip(borders, borders[1:])] if shares else []
                rows += [(product_id, months[at], *means[i:i + 2]) for i, at in enumerate(borders[1:-1])]
            yield pd.DataFrame(rows, columns=["product_id", "year_month", "share_before", "share_after"])

    return series.mapInPandas(changes, "product_id long, year_month string, share_before double, share_after double") \
        .orderBy("product_id", "year_month")


def price_elasticity(delivered_sales: DataFrame, drift: float = DRIFT) -> DataFrame:
    """Per product, how strongly its share of all units reacts to its price, with the usual standard error.

    A least-squares line of ln(share) on ln(price) over the months; prices are taken back to the first
    month's level by the monthly ``drift``.  Slopes come from sums that Spark merges.
    """
    paid = delivered_sales.where((F.col("net") > 0) & (F.col("quantity") > 0))
    sold = paid.groupBy("product_id", month_number(F.col("order_date")).alias("t")).agg(
        F.sum("net").cast("double").alias("net"), F.sum("quantity").alias("units"))
    totals = sold.groupBy("t").agg(F.sum("units").alias("total"))
    first = totals.agg(F.min("t")).scalar()
    price = F.col("net") / F.col("units") / F.pow(F.lit(1 + drift), F.col("t") - first)
    points = sold.join(totals, "t").select("product_id", F.log(price).alias("x"), F.log(F.col("units") / F.col("total")).alias("y"))
    fitted = points.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"), (F.max("x") - F.min("x")).alias("range"))
    known = (F.col("months") >= 3) & (F.col("range") > 1e-12)
    slope = F.col("sxy") / F.col("sxx")
    unexplained = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    return fitted.select("product_id", "months", F.when(known, slope).alias("elasticity"),
                         F.when(known, F.sqrt(unexplained / (F.col("months") - 2) / F.col("sxx"))).alias("std_error")) \
        .orderBy("product_id")
