"""Suggested orders: what each shop is likely to order next, with quantities.

A shop's expected units of a product are its own mean per purchase, drawn towards what
shops of its channel buy: with few purchases the channel says more, with many the shop does.
The products expected most fill an order of the shop's usual size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import run_dir


def suggested_order(delivered_sales: DataFrame, as_of: Column, back: int = 30, channel_weight: int = 100) -> DataFrame:
    """One row per shop, kind and suggested product.

    Kind ``next`` learns from all sales, kind ``backtest`` only from those up to ``back`` days before
    ``as_of``.  The channel counts as much as ``channel_weight`` purchases of the shop.
    Purchases and each shop's products are stored, so that the sales rows are joined once.
    """
    spark = delivered_sales.sparkSession
    base = run_dir(spark, "suggested_order")

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    early = F.coalesce(F.col("order_date") <= F.date_sub(as_of, back), F.lit(False))
    purchases = store("purchases", delivered_sales.select("shop_id", "channel", "order_date", "product_id", "quantity").repartition("shop_id")
                      .groupBy("shop_id", "channel", "order_date", "product_id").agg(F.sum("quantity").alias("units"))
                      .withColumn("early", early))
    kinds = F.explode(F.when(F.col("early"), F.array(F.lit("next"), F.lit("backtest"))).otherwise(F.array(F.lit("next")))).alias("kind")
    shop, channel = ["kind", "shop_id"], ["kind", "channel"]
    habits = (purchases.groupBy("shop_id", "channel", "order_date", "early").agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("products"))
              .select("*", kinds).groupBy(*shop, "channel").agg(F.count(F.lit(1)).alias("purchases"), F.avg("units").alias("size"),
                                                                F.round(F.avg("products")).cast("int").alias("width")))
    # Both kinds share a row until here, as most products of a shop were bought before and after the cut.
    own = (store("own", purchases.groupBy("shop_id", "channel", "product_id").agg(
        F.sum("units").alias("all"), F.sum(F.when(F.col("early"), F.col("units"))).alias("before"), F.max("early").alias("early")))
        .select("*", kinds).select(*shop, "channel", "product_id", F.when(F.col("kind") == "next", F.col("all")).otherwise(F.col("before")).alias("units")))

    # One row per channel with its products, best first: as long as the catalogue.
    sold = own.groupBy(*channel, "product_id").agg(F.sum("units").alias("sold"))
    ranked = sold.groupBy(*channel).agg(
        F.sum("sold").alias("total"), F.sort_array(F.collect_list(F.struct((-F.col("sold")).alias("rank"), "product_id"))).alias("best"))
    # A product that a shop never bought can only be suggested if it is among the channel's best ``width``.
    usual = (habits.join(ranked, channel).select(*shop, F.explode(F.slice("best", 1, F.col("width"))).alias("b"), "total")
             .select(*shop, "b.product_id", F.lit(0).cast("long").alias("units"), (-F.col("b.rank") / F.col("total")).alias("share")))
    known = (own.join(sold, [*channel, "product_id"]).join(ranked.select(*channel, "total"), channel)
             .select(*shop, "product_id", "units", (F.col("sold") / F.col("total")).alias("share")))
    candidates = known.unionByName(usual).repartition(*shop).groupBy(*shop, "product_id").agg(F.max("units").alias("units"), F.max("share").alias("share"))

    expected = (F.col("units") + channel_weight * F.col("share") * F.col("size")) / (F.col("purchases") + channel_weight)
    likeliest = Window.partitionBy(*shop).orderBy(F.desc("expected"), "product_id")
    chosen = (candidates.join(habits, shop).withColumn("expected", expected)
              .withColumn("place", F.row_number().over(likeliest)).where("place <= width"))
    whole = F.sum("expected").over(likeliest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    quantity = F.round(F.col("size") * F.try_divide("expected", whole))
    return chosen.select("shop_id", "kind", "product_id", F.greatest(F.coalesce(quantity, F.lit(1)), F.lit(1)).cast("long").alias("quantity"))
