"""How monthly revenue moved after the month closed.

Every header version says until when it held.  One pass over the versions therefore gives
both views, the one of today and the one at the close, without replaying the past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions import dates
from shelfmark.functions.money import pct
from shelfmark.sources import schemas

MONEY = "decimal(20,2)"


def versions_in_use(headers: DataFrame) -> DataFrame:
    """Header versions that count today (``now``) or counted when their own month closed (``then``).

    A month closes at the midnight that begins the next one.  Copies of a version hold for no
    time at all, so only the last copy counts.
    """
    order = Window.partitionBy("order_id").orderBy("loaded_at")
    close = F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp_ntz")
    until = F.col("until")
    return (headers.withColumn("until", F.lead("loaded_at").over(order))
            .withColumns({"now": until.isNull(),
                          "then": (F.col("loaded_at") < close) & (until.isNull() | (until >= close))})
            .where(F.col("now") | F.col("then")))


def month_close_restatement(headers: DataFrame, lines: DataFrame, shops: DataFrame, products: DataFrame,
                            sales_reps: DataFrame) -> DataFrame:
    """Delivered revenue per month as known at its close and today, and the orders that came or went."""
    value = (lines.join(products.select("product_id"), "product_id", "left_semi")
             .groupBy("order_id").agg(F.sum("net").alias("net")))
    used = (versions_in_use(headers).where(F.col("status") == schemas.DELIVERED)
            .join(shops.select("shop_id"), "shop_id", "left_semi")
            .join(sales_reps.select("rep_id"), "rep_id", "left_semi"))
    orders = (used.join(value, "order_id")
              .groupBy("order_id", dates.year_month(F.col("order_date")).alias("year_month"), "net")
              .agg(F.max("now").alias("now"), F.max("then").alias("then")))
    now, then = F.col("now"), F.col("then")
    months = orders.groupBy("year_month").agg(
        F.coalesce(F.sum(F.when(then, F.col("net"))), F.lit(0)).cast(MONEY).alias("closed_revenue"),
        F.coalesce(F.sum(F.when(now, F.col("net"))), F.lit(0)).cast(MONEY).alias("current_revenue"),
        F.count_if(now & ~then).alias("orders_added"), F.count_if(then & ~now).alias("orders_removed"))
    moved = (F.col("current_revenue") - F.col("closed_revenue")).cast(MONEY)
    return months.select("year_month", "closed_revenue", "current_revenue", moved.alias("restated"),
                         pct(moved, F.col("closed_revenue"), 1, 9).alias("restated_pct"),
                         "orders_added", "orders_removed").orderBy("year_month")
