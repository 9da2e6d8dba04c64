"""Approximate distinct counts and percentiles for very large histories.

HyperLogLog++ and Greenwald-Khanna sketches merge map-side, so these need
one shuffle of small sketches instead of shuffling every distinct key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import dates
from shelfmark.operators.patterns import tickets


def approx_monthly_buyers(delivered_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying shops and orders per month."""
    return (delivered_sales.groupBy(dates.year_month(F.col("order_date")).alias("year_month"))
            .agg(F.approx_count_distinct("shop_id", rsd).cast("double").alias("buyers_est"),
                 F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_est"))
            .orderBy("year_month"))


def approx_product_reach(delivered_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying shops per product."""
    return (delivered_sales.groupBy("product_id")
            .agg(F.approx_count_distinct("shop_id", rsd).cast("double").alias("buyers_est"))
            .orderBy("product_id"))


def approx_ticket_percentiles(delivered_sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per shop channel: exact order count, approximate median and p90 ticket."""
    t = tickets(delivered_sales)
    q = F.percentile_approx("ticket", [0.5, 0.9], accuracy)
    return (t.groupBy("channel").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("channel", "orders", F.col("q")[0].cast("double").alias("median_est"),
                    F.col("q")[1].cast("double").alias("p90_est"))
            .orderBy("channel"))
