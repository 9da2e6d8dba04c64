"""Changes over time: prices and mix, order channels, days around holidays, rep zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions import dates
from shelfmark.functions.money import rounded

ORDER_CHANNELS = ("presale", "whatsapp", "counter", "web")
WEEKS_AROUND = (7, 14, 21, 28)


def category_price_drift(delivered_sales: DataFrame) -> DataFrame:
    """Month-on-month change of each category's average unit price, split into price and mix.

    Sales are summed once per category, month and product; all later steps
    work on that small table.
    """
    sold = (delivered_sales.where((F.col("unit_price") > 0) & (F.col("quantity") > 0))
            .groupBy("category", dates.year_month(F.col("order_date")).alias("year_month"), "product_id")
            .agg(F.sum("net").cast("decimal(18,2)").alias("n"), F.sum("quantity").cast("decimal(10,0)").alias("u")))
    steps = Window.partitionBy("category").orderBy("year_month")
    months = (sold.groupBy("category", "year_month")
              .agg(F.sum("n").cast("decimal(18,2)").alias("cn"), F.sum("u").cast("decimal(10,0)").alias("cu"))
              .withColumns({"avg": F.col("cn") / F.col("cu"), "last_month": F.lag("year_month").over(steps)}))
    months = months.withColumn("last_avg", F.lag("avg").over(steps))
    before = sold.select("category", F.col("year_month").alias("last_month"), "product_id",
                         (F.col("n") / F.col("u")).alias("was"))
    price = (sold.join(months.select("category", "year_month", "last_month"), ["category", "year_month"])
             .join(before, ["category", "last_month", "product_id"])
             .groupBy("category", "year_month").agg(F.sum(F.col("n") - F.col("u") * F.col("was")).alias("risen")))
    change = F.col("avg") - F.col("last_avg")
    effect = F.when(F.col("last_avg").isNotNull(), F.coalesce(F.col("risen"), F.lit(0)) / F.col("cu"))
    return months.join(price, ["category", "year_month"], "left").select(
        "category", "year_month", rounded(F.col("avg"), 2).alias("avg_price"),
        rounded(change, 2).alias("price_change"), rounded(effect, 2).alias("price_effect"),
        rounded(change - effect, 2).alias("mix_effect"),
        rounded(F.try_divide(change * 100, F.col("last_avg")), 1, 9).alias("change_pct")).orderBy("category", "year_month")


def shop_channel_migration(delivered_sales: DataFrame, as_of: Column, days: int = 365) -> DataFrame:
    """Shops whose shares of spend per order channel differ between the last two years.

    Shares are compared as cross products, so equal shares are equal exactly.
    """
    day, channel = F.col("order_date"), F.lower(F.trim("order_channel"))
    recent = day > F.date_sub(as_of, days)
    per = (delivered_sales.where((day > F.date_sub(as_of, 2 * days)) & (day <= as_of) & channel.isin(*ORDER_CHANNELS))
           .groupBy("shop_id", channel.alias("c"))
           .agg(F.coalesce(F.sum(F.when(~recent, F.col("net"))), F.lit(0)).cast("decimal(16,2)").alias("b"),
                F.coalesce(F.sum(F.when(recent, F.col("net"))), F.lit(0)).cast("decimal(16,2)").alias("r")))
    totals = per.groupBy("shop_id").agg(F.sum("b").cast("decimal(16,2)").alias("tb"),
                                        F.sum("r").cast("decimal(16,2)").alias("tr"))
    moved = (per.join(totals.where("tb > 0 and tr > 0"), "shop_id")
             .withColumn("rise", F.col("r") * F.col("tb") - F.col("b") * F.col("tr")))
    out = moved.groupBy("shop_id", "tb", "tr").agg(
        F.min(F.struct("rise", "c"))["c"].alias("from_channel"),
        F.min(F.struct((-F.col("rise")).alias("fall"), "c"))["c"].alias("to_channel"),
        F.sum(F.greatest("rise", F.lit(0))).cast("decimal(34,4)").alias("rises")).where("rises > 0")
    return out.select("shop_id", "from_channel", "to_channel",
                      rounded(F.col("rises") / F.col("tb") * 100 / F.col("tr"), 1, 5).alias("moved_pct"),
                      F.col("tb").cast("decimal(20,2)").alias("revenue_before"),
                      F.col("tr").cast("decimal(20,2)").alias("revenue_recent")).orderBy("shop_id")


def holiday_effect(delivered_sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Revenue on the days next to holidays against the same weekday in nearby weeks without one."""
    daily = delivered_sales.groupBy(F.col("order_date").alias("day")).agg(F.sum("net").alias("net"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(daily, "day", "left") \
        .select("day", F.coalesce("net", F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    closed = holidays.select(F.col("holiday_date").alias("day")).distinct()
    weeks = closed.select(F.date_trunc("week", "day").alias("week")).distinct()
    normal = days.withColumn("week", F.date_trunc("week", "day")).join(weeks, "week", "left_anti")
    sides = F.explode(F.array(F.struct(F.lit("before").alias("side"), F.lit(-1).alias("step")),
                              F.struct(F.lit("after").alias("side"), F.lit(1).alias("step"))))
    near = (holidays.select("holiday_date", F.col("name").alias("holiday"), sides.alias("s"))
            .select("holiday_date", "holiday", "s.side", F.date_add("holiday_date", F.col("s.step")).alias("day"))
            .join(closed, "day", "left_anti").join(days, "day"))
    like = F.explode(F.array(*[F.lit(sign * d) for d in WEEKS_AROUND for sign in (-1, 1)]))
    usual = (near.select("day").distinct().withColumn("step", like)
             .select("day", F.date_add("day", F.col("step")).alias("other"))
             .join(normal.select(F.col("day").alias("other"), F.col("revenue").alias("r")), "other")
             .groupBy("day").agg((F.sum("r").cast("decimal(20,2)") / F.count(F.lit(1)).cast("decimal(3,0)")).alias("usual")))
    return near.join(usual, "day", "left").select(
        "holiday_date", "side", "holiday", "day", F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        rounded(F.col("usual"), 2, 20).alias("normal_revenue"),
        rounded(F.try_divide((F.col("revenue") - F.col("usual")) * 100, F.col("usual")), 1, 12).alias("effect_pct"),
    ).orderBy("holiday_date", "side")


def rep_zone_coverage(delivered_sales: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """Per rep zone: shops buying from reps of other zones, and shops of other zones its reps serve."""
    crossing = (delivered_sales.where(F.col("zone").isNotNull() & (F.col("zone") != F.col("rep_zone")))
                .groupBy("shop_id", "zone", "rep_zone").agg(F.sum("net").alias("net")))

    def side(zone: str, shops: str, revenue: str) -> DataFrame:
        return crossing.groupBy(F.col(zone).alias("z")).agg(F.count_distinct("shop_id").alias(shops),
                                                            F.sum("net").cast("decimal(20,2)").alias(revenue))

    out = (sales_reps.select(F.col("zone").alias("z")).distinct()
           .join(side("zone", "shops_with_outside_rep", "outside_rep_revenue"), "z", "left")
           .join(side("rep_zone", "shops_outside_zone", "outside_zone_revenue"), "z", "left"))
    zero = F.lit(0)
    return out.select(
        F.col("z").alias("rep_zone"), F.coalesce("shops_with_outside_rep", zero).cast("bigint").alias("shops_with_outside_rep"),
        F.coalesce("outside_rep_revenue", zero).cast("decimal(20,2)").alias("outside_rep_revenue"),
        F.coalesce("shops_outside_zone", zero).cast("bigint").alias("shops_outside_zone"),
        F.coalesce("outside_zone_revenue", zero).cast("decimal(20,2)").alias("outside_zone_revenue")).orderBy("rep_zone")
