"""Shops keyed twice in the ERP, brought back to one id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import business_key


def shop_masters(shops: DataFrame) -> DataFrame:
    """Per shop: the lowest id of the same business, and whether its name also stands in another town.

    Name and town must both agree, apart from case, accents and white space.  A shared name alone
    merges nothing, and shops with a blank name stand alone.  Groups are reduced by aggregation
    before they meet their members, so a name shared by very many shops is no burden.
    """
    keyed = shops.select("shop_id", business_key(F.col("legal_name")).alias("n"), business_key(F.col("town")).alias("t"))
    named = keyed.where("n != ''")
    business = named.groupBy("n", "t").agg(F.min("shop_id").alias("master_id"))
    elsewhere = business.groupBy("n").agg((F.min("t") != F.max("t")).alias("needs_review"))
    return (keyed.join(business, ["n", "t"], "left").join(elsewhere, "n", "left")
            .select("shop_id", F.coalesce("master_id", "shop_id").alias("master_id"),
                    F.coalesce("needs_review", F.lit(False)).alias("needs_review")))


def orders_of_masters(orders: DataFrame, masters: DataFrame) -> DataFrame:
    """Orders with ``shop_id`` replaced by the master's id; unknown shops keep theirs."""
    return (orders.join(masters.select("shop_id", "master_id"), "shop_id", "left")
            .withColumn("shop_id", F.coalesce("master_id", "shop_id")).select(*orders.columns))
