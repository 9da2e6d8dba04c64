"""Demand forecast per product and month.

The company's monthly units follow a fitted model: a level per calendar month and
one growth rate, by least squares on the logarithms.  A product gets its share of the
units of the latest twelve months known.  Growth and season are so learned from all sales
together, where single products are too noisy to show them.

Sales are summed per product and month once; everything after works on that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.session import shared_dir

MONTHS = 12


def month_number(day: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by 1."""
    return F.year(day) * MONTHS + F.month(day) - 1


def month_text(number: Column) -> Column:
    """'YYYY-MM' of a month number."""
    return F.format_string("%04d-%02d", F.floor(number / MONTHS), number % MONTHS + 1)


def monthly_demand(delivered_sales: DataFrame) -> DataFrame:
    """Units per product and month (``t``), for the months with sales."""
    return (delivered_sales.groupBy("product_id", month_number(F.col("order_date")).alias("t"))
            .agg(F.sum("quantity").alias("units")))


def company_units(history: DataFrame, months: DataFrame) -> DataFrame:
    """Expected units of all products for each month ``t`` of ``months``.

    Least squares of ln(units) on the month's number and its calendar month.  A calendar
    month without history gets the mean level of the others; less than two years show no growth.
    """
    season = F.col("t") % MONTHS
    known = (history.groupBy("t").agg(F.sum("units").alias("u")).where("u > 0")
             .select("t", season.alias("m"), F.log("u").alias("y")))
    means = known.groupBy("m").agg(F.avg("t").alias("mean_t"), F.avg("y").alias("mean_y"))
    apart = F.col("t") - F.col("mean_t")
    growth = F.coalesce(known.join(means, "m").agg(
        F.try_divide(F.sum(apart * (F.col("y") - F.col("mean_y"))), F.sum(apart * apart))).scalar(), F.lit(0.0))
    levels = means.select("m", (F.col("mean_y") - growth * F.col("mean_t")).alias("level"))
    level = F.coalesce("level", levels.agg(F.avg("level")).scalar())
    return (months.withColumn("m", season).join(levels, "m", "left")
            .select("t", F.coalesce(F.exp(level + growth * F.col("t")), F.lit(0.0)).alias("expected")))


def product_units(history: DataFrame, last: Column, months: DataFrame) -> DataFrame:
    """Expected units per product and month; ``history`` holds no month after ``last``."""
    recent = history.where(F.col("t") > last - MONTHS)
    total = recent.agg(F.sum("units")).scalar()
    shares = recent.groupBy("product_id").agg(F.try_divide(F.sum("units"), total).alias("share"))
    expected = company_units(history, months)
    # Every product meets each of the few months to predict.
    every = F.explode(expected.agg(F.collect_list(F.struct("t", "expected"))).scalar())
    return (shares.select("product_id", "share", every.alias("e"))
            .select("product_id", "e.t", (F.col("share") * F.col("e.expected")).alias("forecast")))


def demand_forecast(delivered_sales: DataFrame, as_of: Column, ahead: int = 3) -> DataFrame:
    """Units per product for the next ``ahead`` months, and for the last twelve as a backtest.

    The backtest learns only from months before the first one it predicts.
    """
    spark = delivered_sales.sparkSession
    shared_dir(spark)
    demand = monthly_demand(delivered_sales).checkpoint()
    last = spark.range(1).select(month_number(as_of).alias("t")).scalar()
    cut = last - MONTHS
    months = spark.range(1, MONTHS + ahead + 1).select((cut + F.col("id")).cast("int").alias("t"))
    past, coming = months.where(F.col("t") <= last), months.where(F.col("t") > last)
    predicted = product_units(demand.where(F.col("t") <= cut), cut, past).unionByName(product_units(demand, last, coming))
    frame = (demand.select("product_id").distinct()
             .withColumn("t", F.explode(F.sequence(cut + 1, last + ahead))))
    sold = demand.select("product_id", "t", F.col("units").alias("sold"))
    year_before = demand.select("product_id", (F.col("t") + MONTHS).alias("t"), F.col("units").alias("before"))
    key = ["product_id", "t"]
    backtest = F.col("t") <= last
    return (frame.join(predicted, key, "left").join(sold, key, "left").join(year_before, key, "left")
            .select("product_id", month_text(F.col("t")).alias("year_month"),
                    F.when(backtest, "backtest").otherwise("forecast").alias("kind"),
                    F.when(backtest, F.coalesce("sold", F.lit(0))).cast("long").alias("actual"),
                    F.coalesce("before", F.lit(0)).cast("long").alias("last_year"),
                    F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
            .orderBy("product_id", "year_month"))
