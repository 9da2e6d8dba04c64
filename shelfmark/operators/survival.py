"""How long shops keep buying, with shops that still buy counted as far as they are known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def churn_survival(delivered_sales: DataFrame, as_of: Column, idle_days: int = 75) -> DataFrame:
    """Share of a channel's shops still buying after any length of time (Kaplan and Meier's estimate).

    A shop idle for more than ``idle_days`` is lost at its last purchase.  The others still buy:
    they are at risk up to their last purchase and then leave the count without a loss.
    After the first step there is at most one row per channel and day of the history.
    """
    shops = delivered_sales.groupBy("channel", "shop_id").agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    lost = F.datediff(as_of, F.col("last")) > idle_days
    lengths = (shops.groupBy("channel", F.datediff("last", "first").alias("days"))
               .agg(F.count(F.lit(1)).alias("shops"), F.count_if(lost).alias("lost")))
    longer = Window.partitionBy("channel").orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("channel").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    events = lengths.withColumn("at_risk", F.sum("shops").over(longer)).where("lost > 0")
    return events.select("channel", "days", "at_risk", "lost",
                         F.product(1 - F.col("lost") / F.col("at_risk")).over(so_far).alias("survival")) \
        .orderBy("channel", "days")
