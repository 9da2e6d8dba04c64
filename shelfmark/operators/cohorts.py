"""Cohorts of first delivered purchase, retention and monthly customer flow.

Everything works on distinct (shop, month) activity, at most one row per
shop and month, so per-shop windows stay small even for the largest shop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.money import pct, rounded


def active_months(delivered_orders: DataFrame) -> DataFrame:
    """Distinct (shop_id, month) with a delivered current order; month is its first day."""
    return delivered_orders.select("shop_id", F.trunc("order_date", "month").alias("month")).distinct()


def with_cohort(activity: DataFrame) -> DataFrame:
    """Add each shop's cohort (first active month) and the month offset k."""
    a = activity.withColumn("cohort", F.min("month").over(Window.partitionBy("shop_id")))
    return a.withColumn("k", F.months_between("month", "cohort").cast("int"))


def cohort_counts(delivered_orders: DataFrame, offsets: Sequence[int] = (0, 1, 2, 3, 6, 12)) -> DataFrame:
    """Shops of each cohort active in exactly month k after it."""
    a = with_cohort(active_months(delivered_orders))
    cols = [F.count_if(F.col("k") == k).alias(f"m{k}") for k in offsets]
    return (a.groupBy(F.date_format("cohort", "yyyy-MM").alias("cohort")).agg(*cols)
            .orderBy("cohort"))


def cohort_retention(delivered_orders: DataFrame, as_of: Column,
                     offsets: Sequence[int] = (1, 3, 6, 12)) -> DataFrame:
    """Retention % of each cohort; months not yet observable are NULL (month 1 never is)."""
    a = with_cohort(active_months(delivered_orders))
    counts = a.groupBy("cohort").agg(F.count_if(F.col("k") == 0).alias("m0"),
                                     *[F.count_if(F.col("k") == k).alias(f"m{k}") for k in offsets])
    cols = []
    for k in offsets:
        value = pct(F.col(f"m{k}"), F.col("m0"), 1, 5)
        if k != 1:
            value = F.when(F.add_months("cohort", k) <= as_of, value)
        cols.append(value.alias(f"ret_{k}_pct"))
    return counts.select(F.date_format("cohort", "yyyy-MM").alias("cohort"),
                         F.col("m0").alias("new_shops"), *cols).orderBy("cohort")


def customer_flow(delivered_orders: DataFrame) -> DataFrame:
    """Per month: active shops split into new, retained and reactivated, and those leaving."""
    a = active_months(delivered_orders)
    w = Window.partitionBy("shop_id").orderBy("month")
    a = a.withColumns({"prev": F.lag("month").over(w), "next": F.lead("month").over(w)})
    before, after = F.add_months("month", -1), F.add_months("month", 1)
    per = a.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("prev").isNull()).alias("new"),
        F.count(F.col("prev")).alias("_with_prev"),
        F.count_if(F.col("prev") == before).alias("_retained"),
        F.count_if(F.col("prev") < before).alias("reactivated"),
        F.count_if(F.col("next").isNull() | (F.col("next") > after)).alias("leaving"))
    return per.select(
        F.date_format("month", "yyyy-MM").alias("month"), "active", "new",
        F.when(F.col("_with_prev") > 0, F.col("_retained")).alias("retained"),
        "reactivated", "leaving").orderBy("month")


def cohort_lifetime_value(delivered_orders: DataFrame, delivered_sales: DataFrame) -> DataFrame:
    """Per cohort: shops, mean orders, mean revenue, mean margin and total margin."""
    cohort = delivered_orders.groupBy("shop_id").agg(F.trunc(F.min("order_date"), "month").alias("cohort"))
    o = delivered_sales.groupBy("order_id", "shop_id").agg(F.sum("net").alias("net"),
                                                           F.sum("margin").alias("margin"))
    shop = o.groupBy("shop_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("net").alias("R"),
                                    F.sum("margin").alias("M"))
    per = shop.join(cohort, "shop_id").groupBy("cohort").agg(
        F.count(F.lit(1)).alias("shops"), F.avg("orders").alias("ao"), F.avg("R").alias("ar"),
        F.avg("M").alias("am"), F.sum("M").alias("tm"))
    return per.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), "shops",
        rounded(F.col("ao"), 1, 10).alias("avg_orders"),
        rounded(F.col("ar"), 0, 18).alias("avg_revenue"),
        rounded(F.col("am"), 0, 18).alias("avg_margin"),
        rounded(F.col("tm"), 0, 18).alias("total_margin")).orderBy("cohort")
