"""Suggested orders: hand-worked rows, no look ahead, and better than repeating the last purchase."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmark.operators.suggestions import suggested_order
from shelfmark.sources.star import Star

SALES = "shop_id long, channel string, order_date date, product_id long, quantity int"
AS_OF = dt.date(2024, 6, 30)


def suggest(spark, rows, **options):
    found = suggested_order(spark.createDataFrame(rows, SALES), F.lit(AS_OF), **options)
    return {(r.shop_id, r.kind, r.product_id): r.quantity for r in found.collect()}


def test_shops_keep_their_habits_and_new_ones_follow_their_channel(spark):
    early, late = dt.date(2024, 2, 1), dt.date(2024, 6, 10)
    rows = [(1, "bar", early + dt.timedelta(days=n), p, q) for n in range(20) for p, q in ((7, 6), (8, 2))]
    rows += [(2, "bar", late, 9, 4), (3, "shop", early, 5, 1)]
    found = suggest(spark, rows, channel_weight=1)
    # Shop 1 buys 8 units of two products each time; shop 2 bought once, after the cut, one product of 4 units.
    assert {k: v for k, v in found.items() if k[0] == 1} == {
        (1, "next", 7): 6, (1, "next", 8): 2, (1, "backtest", 7): 6, (1, "backtest", 8): 2}
    assert {k: v for k, v in found.items() if k[0] == 2} == {(2, "next", 9): 4}
    assert {k: v for k, v in suggest(spark, rows, channel_weight=100).items() if k[0] == 2} == {(2, "next", 7): 4}
    assert found[3, "next", 5] == found[3, "backtest", 5] == 1


def test_sales_rows_are_joined_once(spark):
    rows = [(1, "bar", dt.date(2024, 2, 1), 7, 6)]
    touched = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            touched.add(batch.num_rows)
            yield batch

    sales = spark.createDataFrame(rows, SALES).mapInArrow(counted, SALES)
    assert suggested_order(sales, F.lit(AS_OF)).count() == 2
    assert touched.value == 1


def test_no_sales_no_suggestions(spark):
    assert suggest(spark, []) == {}


def test_backtest_beats_the_last_purchase_and_ignores_later_sales(spark, sf0001):
    star = Star.read(spark, sf0001)
    sales = star.delivered_sales.select("shop_id", "channel", "order_date", "product_id", "quantity").checkpoint()
    as_of = F.lit(sales.agg(F.max("order_date")).first()[0])
    cut = F.date_sub(as_of, 30)
    backtest = suggested_order(sales, as_of).where("kind = 'backtest'").drop("kind").checkpoint()
    changed = sales.withColumn("quantity", F.when(F.col("order_date") > cut, F.col("quantity") * 9 + 1).otherwise(F.col("quantity")))
    again = suggested_order(changed, as_of).where("kind = 'backtest'").drop("kind")
    assert sorted(map(tuple, backtest.collect())) == sorted(map(tuple, again.collect()))

    units = sales.groupBy("shop_id", "product_id", "order_date").agg(F.sum("quantity").alias("quantity"))
    per_shop = Window.partitionBy("shop_id")
    before, after = units.where(F.col("order_date") <= cut), units.where(F.col("order_date") > cut)
    last = before.withColumn("d", F.max("order_date").over(per_shop)).where("d = order_date")
    following = after.withColumn("d", F.min("order_date").over(per_shop)).where("d = order_date").join(before, "shop_id", "left_semi")

    def score(guess):
        guess = guess.join(following, "shop_id", "left_semi").select("shop_id", "product_id", F.col("quantity").alias("guess"))
        both = following.join(guess, ["shop_id", "product_id"], "full").agg(
            F.sum(F.least("guess", "quantity") * F.when(F.col("guess").isNotNull() & F.col("quantity").isNotNull(), 1)).alias("hit"),
            F.sum("guess").alias("g"), F.sum("quantity").alias("q")).first()
        return 2 * both.hit / (both.g + both.q)

    assert score(backtest) > 1.5 * score(last)
