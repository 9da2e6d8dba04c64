"""Time KPIs and the BI monthly view over delivered sales rows.

Sales rows arrive hash-partitioned by ``order_id`` (from the lines-orders
join), so each analysis first aggregates to one row per order with no extra
shuffle, and only then counts distinct shops.  This keeps a single distinct
aggregate per query instead of Spark's row-expanding multi-distinct plan.
Windows then run over at most one row per month or weekday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions import dates
from shelfmark.functions.money import pct, ratio, rounded


def order_grain(sales: DataFrame, *keys: str) -> DataFrame:
    """One row per order: its sums of net, margin, gross and units plus ``keys``."""
    return sales.groupBy("order_id", "shop_id", *keys).agg(
        F.sum("net").alias("net"), F.sum("margin").alias("margin"),
        F.sum("gross").alias("gross"), F.sum("quantity").alias("units"))


def _by_month(sales: DataFrame) -> DataFrame:
    orders = order_grain(sales.withColumn("year_month", dates.year_month(F.col("order_date"))),
                         "year_month")
    return orders.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("shop_id").alias("buyers"),
        F.sum("net").alias("R"), F.sum("margin").alias("M"),
        F.sum("gross").alias("G"), F.sum("units").alias("U"))


def monthly_dashboard(delivered_sales: DataFrame) -> DataFrame:
    """Orders, buyers, revenue, ticket, margin %, MoM, YoY, 3-row moving average, running total."""
    m = _by_month(delivered_sales)
    w = Window.orderBy("year_month")
    r1, r12 = F.lag("R", 1).over(w), F.lag("R", 12).over(w)
    return m.select(
        "year_month", "orders", "buyers",
        rounded(F.col("R"), 0, 18).alias("revenue"),
        rounded(ratio(F.col("R"), F.col("orders")), 0, 18).alias("avg_ticket"),
        pct(F.col("M"), F.col("R"), 1, 7).alias("margin_pct"),
        pct(F.col("R") - r1, r1, 1, 9).alias("mom_pct"),
        pct(F.col("R") - r12, r12, 1, 9).alias("yoy_pct"),
        rounded(F.avg("R").over(w.rowsBetween(-2, 0)), 0, 18).alias("ma3"),
        rounded(F.sum("R").over(w.rowsBetween(Window.unboundedPreceding, 0)), 0, 20).alias("running"),
    ).orderBy("year_month")


def real_vs_nominal_growth(delivered_sales: DataFrame) -> DataFrame:
    """Year-on-year growth of revenue against units: real growth or price only."""
    m = _by_month(delivered_sales)
    w = Window.orderBy("year_month")
    r12, u12 = F.lag("R", 12).over(w), F.lag("U", 12).over(w)
    m = m.withColumns({"R12": r12, "U12": u12})
    reading = (F.when(F.col("U12").isNull(), "no_base")
               .when(F.col("U") > F.col("U12"), "real").otherwise("nominal_only"))
    return m.select(
        "year_month",
        pct(F.col("R") - F.col("R12"), F.col("R12"), 1, 9).alias("revenue_yoy_pct"),
        pct(F.col("U") - F.col("U12"), F.col("U12"), 1, 9).alias("units_yoy_pct"),
        reading.alias("reading"),
    ).orderBy("year_month")


def seasonality_index(delivered_sales: DataFrame) -> DataFrame:
    """Revenue per calendar month pooled over years, its share and an index (100 = mean month)."""
    m = (delivered_sales.groupBy(F.month("order_date").cast("int").alias("month"))
         .agg(F.sum("net").alias("R")))
    everything = Window.partitionBy()
    return m.select(
        "month", dates.month_name(F.col("month")).alias("month_name"),
        rounded(F.col("R"), 0, 18).alias("revenue"),
        pct(F.col("R"), F.sum("R").over(everything), 1, 5).alias("pct_of_total"),
        pct(F.col("R"), F.avg("R").over(everything), 0, 6).alias("index"),
    ).orderBy("month")


def weekday_profile(delivered_sales: DataFrame) -> DataFrame:
    """Orders, revenue and share of orders per weekday (0 = Sunday)."""
    orders = order_grain(delivered_sales.withColumn("weekday", dates.weekday(F.col("order_date"))),
                         "weekday")
    m = orders.groupBy(F.col("weekday").cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net").alias("R"))
    return m.select(
        "weekday", dates.day_name(F.col("weekday")).alias("day_name"), "orders",
        rounded(F.col("R"), 0, 18).alias("revenue"),
        pct(F.col("orders"), F.sum("orders").over(Window.partitionBy()), 1, 5).alias("pct_orders"),
    ).orderBy("weekday")


def rep_performance(delivered_sales: DataFrame) -> DataFrame:
    """Reps ranked by revenue and by margin ratio, with active shops, orders and ticket."""
    orders = order_grain(delivered_sales, "rep_name", "rep_zone")
    m = orders.groupBy("rep_name", "rep_zone").agg(
        F.count_distinct("shop_id").alias("active_shops"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("net").alias("R"), F.sum("margin").alias("M"))
    m = m.withColumn("ratio", ratio(F.col("M").cast("decimal(20,2)"), F.col("R").cast("decimal(20,2)")))
    return m.select(
        "rep_name", "rep_zone", "active_shops", "orders",
        rounded(F.col("R"), 0, 18).alias("revenue"),
        rounded(ratio(F.col("R"), F.col("orders")), 0, 18).alias("avg_ticket"),
        pct(F.col("M"), F.col("R"), 1, 7).alias("margin_pct"),
        F.rank().over(Window.orderBy(F.col("R").desc())).alias("revenue_rank"),
        F.rank().over(Window.orderBy(F.col("ratio").desc_nulls_last())).alias("margin_rank"),
        "R",
    ).orderBy(F.col("R").desc(), "rep_name", "rep_zone").drop("R")


def kpi_monthly_view(delivered_sales: DataFrame) -> DataFrame:
    """BI monthly view: orders, buyers, units, gross, net, discounts, margin, margin %, ticket."""
    m = _by_month(delivered_sales)
    return m.select(
        "year_month",
        F.substring("year_month", 1, 4).cast("int").alias("year"),
        F.substring("year_month", 6, 2).cast("int").alias("month"),
        "orders", "buyers", F.col("U").cast("bigint").alias("units"),
        rounded(F.col("G"), 2, 18).alias("gross"),
        rounded(F.col("R"), 2, 18).alias("net"),
        rounded(F.col("G") - F.col("R"), 2, 18).alias("discounts"),
        rounded(F.col("M"), 2, 18).alias("margin"),
        pct(F.col("M"), F.col("R"), 2, 7).alias("margin_pct"),
        rounded(ratio(F.col("R"), F.col("orders")), 2, 18).alias("avg_ticket"),
    ).orderBy("year_month")


def orders_in_period(orders: DataFrame, start: str = "2025-06-01", end: str = "2025-07-01") -> DataFrame:
    """Current orders with start <= order_date < end, any status.

    The bounds are a plain range on the raw date column, which Spark pushes
    into the Parquet scan (a function of the column, such as its year, would
    not be pushed).
    """
    inside = (F.col("order_date") >= F.lit(start).cast("date")) & (F.col("order_date") < F.lit(end).cast("date"))
    return orders.filter(inside).agg(F.count(F.lit(1)).alias("orders"))


def order_channel_counts(orders: DataFrame, channel: str = "web") -> DataFrame:
    """Orders and distinct shops of one order channel (exact match), any status."""
    return orders.filter(F.col("order_channel") == F.lit(channel)).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("shop_id").alias("shops"))


def category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category over every distinct line, any status, headers not required."""
    return (lines.join(products.select("product_id", "category"), "product_id")
            .groupBy("category").agg(F.sum("net").cast("decimal(20,2)").alias("revenue"))
            .orderBy("category"))


def customer_revenue(delivered_sales: DataFrame) -> DataFrame:
    """Delivered revenue and distinct orders per shop, computed live from sales rows."""
    orders = order_grain(delivered_sales)
    return (orders.groupBy("shop_id").agg(F.sum("net").cast("decimal(20,2)").alias("revenue"),
                                          F.count(F.lit(1)).alias("orders"))
            .orderBy("shop_id"))


def zone_monthly_kpis(delivered_sales: DataFrame) -> DataFrame:
    """Per shop zone and month: orders, buying shops, revenue, margin % and ticket.

    Shops without a zone are reported under 'unassigned' so their sales are
    not lost from the zone totals.
    """
    s = delivered_sales.withColumns({
        "year_month": dates.year_month(F.col("order_date")),
        "zone": F.coalesce(F.col("zone"), F.lit("unassigned")),
    })
    o = order_grain(s, "zone", "year_month")
    m = o.groupBy("zone", "year_month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("shop_id").alias("buyers"),
        F.sum("net").alias("R"), F.sum("margin").alias("M"))
    return m.select(
        "zone", "year_month", "orders", "buyers",
        rounded(F.col("R"), 0, 18).alias("revenue"),
        pct(F.col("M"), F.col("R"), 1, 7).alias("margin_pct"),
        rounded(ratio(F.col("R"), F.col("orders")), 0, 18).alias("avg_ticket"),
    ).orderBy("zone", "year_month")
