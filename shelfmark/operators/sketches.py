"""Stored daily summaries of who bought, for distinct shops over any period and channels.

A summary is a HyperLogLog sketch of shop ids: at most 16 kB however many shops buy, with a standard
error of 0.8%.  Sketches merge, and a shop found in several of them counts once, so any
period and set of channels is answered from the store without reading sales again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG2_REGISTERS = 14


def store_buyers(delivered_sales: DataFrame, path: str) -> None:
    """Write one sketch of the buying shops per day and order channel (compared exactly)."""
    (delivered_sales.groupBy(F.col("order_date").alias("day"), "order_channel")
     .agg(F.hll_sketch_agg("shop_id", LOG2_REGISTERS).alias("buyers"))
     .write.mode("overwrite").parquet(path))


def buyers_between(spark: SparkSession, path: str, start: str, end: str, channels: Sequence[str] | None = None) -> DataFrame:
    """Estimated distinct shops that bought from ``start`` to ``end``, both included, through ``channels`` (default: all)."""
    days = spark.read.parquet(path).where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if channels is not None:
        days = days.where(F.col("order_channel").isin(list(channels)))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("double").alias("buyers_est"))


def rolling_buyers(spark: SparkSession, path: str, days: int = 90) -> DataFrame:
    """Per day and channel with a purchase in the ``days`` up to it: distinct buyers of the channel and of all channels.

    Each sketch is merged into the days it counts for.  Their number depends on the calendar, not on the sales.
    """
    stored = spark.read.parquet(path)
    last = stored.agg(F.max("day")).scalar()
    counted = F.sequence("day", F.least(F.date_add("day", days - 1), last))
    channels = (stored.select(F.explode(counted).alias("day"), "order_channel", "buyers")
                .groupBy("day", "order_channel").agg(F.hll_union_agg("buyers").alias("buyers")))
    all_channels = channels.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers_est"))
    return (channels.join(all_channels, "day")
            .select("day", "order_channel", F.hll_sketch_estimate("buyers").cast("double").alias("channel_buyers_est"), "buyers_est")
            .orderBy("day", "order_channel"))
