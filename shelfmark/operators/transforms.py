"""Reusable table transforms: calendar, repeatable hashing and sampling,
weighted labels, unit expansion, closed-day rolling, price indexing and
line renumbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions import dates
from shelfmark.functions.hashing import hash_uniform_value, key_crc
from shelfmark.operators.quality import day_span
from shelfmark.sources.star import distinct_rows


def build_calendar(headers: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per day from the first to the last order date, with parts, names and flags."""
    days = day_span(headers)
    hol = holidays.select(F.col("holiday_date").alias("day"), F.lit(True).alias("_h")).distinct()
    d = F.col("day")
    wd = dates.weekday(d)
    return days.join(hol, "day", "left").select(
        "day",
        F.year(d).cast("smallint").alias("year"),
        F.month(d).cast("smallint").alias("month"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.quarter(d).cast("smallint").alias("quarter"),
        dates.year_month(d).alias("year_month"),
        dates.month_name(F.month(d)).alias("month_name"),
        wd.cast("smallint").alias("weekday"),
        dates.day_name(wd).alias("day_name"),
        wd.isin(0, 6).alias("is_weekend"),
        F.col("_h").isNotNull().alias("is_holiday"),
    ).orderBy("day")


def hash_uniform(df: DataFrame, key: str = "shop_id", salt: str = "channel") -> DataFrame:
    """A repeatable value u in [0, 1) per row from CRC-32 of the key text plus a salt."""
    return df.select(key, hash_uniform_value(F.col(key), salt).alias("u"))


def weighted_assign(df: DataFrame, key: str = "shop_id", salt: str = "segment",
                    thresholds: Sequence[float] = (0.34, 0.58, 0.76, 0.90, 0.97),
                    skew: float = 2.2, buckets: int = 320) -> DataFrame:
    """A weighted label from cumulative thresholds and a skewed bucket 1 + floor(u^k x n)."""
    u = hash_uniform_value(F.col(key), salt)
    label: Column | None = None
    for i, t in enumerate(thresholds, start=1):
        cond = F.col("u") < F.lit(t).cast("decimal(5,4)")
        label = F.when(cond, i) if label is None else label.when(cond, i)
    label = label.otherwise(len(thresholds) + 1)
    bucket = 1 + F.floor(F.pow(F.col("u").cast("double"), skew) * buckets)
    return df.select(key, u.alias("u")).select(key, "u", label.cast("int").alias("label"),
                                               bucket.cast("int").alias("bucket"))


def hash_sample(df: DataFrame, key: str = "shop_id", n: int = 320, salt: str = "sample") -> DataFrame:
    """Exactly n rows with the smallest CRC-32 of key + salt (ties by key); all if fewer.

    ``orderBy().limit(n)`` runs as a distributed top-n; only the n chosen rows
    are numbered.
    """
    crc = df.select(key, key_crc(F.col(key), salt).alias("crc"))
    top = crc.orderBy("crc", key).limit(n)
    return top.select(key, "crc", F.row_number().over(Window.orderBy("crc", key)).cast("int")
                      .alias("rank")).orderBy("rank")


def expand_units(lines: DataFrame) -> DataFrame:
    """One numbered row per unit of each distinct line; lines with quantity < 1 give none."""
    pos = lines.filter(F.col("quantity") >= 1)
    return pos.select("order_id", "line",
                      F.explode(F.sequence(F.lit(1), F.col("quantity"))).alias("unit_no"),
                      "product_id")


def roll_closed_days(orders: DataFrame) -> DataFrame:
    """Move orders dated on a Sunday to the following Monday."""
    d = F.col("order_date")
    return orders.select("order_id", "order_date",
                         F.when(F.dayofweek(d) == 1, F.date_add(d, 1)).otherwise(d).alias("business_date"))


def index_prices(products: DataFrame, headers: DataFrame, rate: float = 0.012) -> DataFrame:
    """Monthly list price compounded at ``rate`` per whole month since the first order month."""
    base = headers.agg(F.trunc(F.min("order_date"), "month")).scalar()
    last = headers.agg(F.trunc(F.max("order_date"), "month")).scalar()
    months = F.sequence(base, last, F.expr("INTERVAL 1 MONTH"))
    p = products.select("product_id", "list_price", F.explode(months).alias("m"), base.alias("_base"))
    k = F.months_between("m", "_base").cast("int")
    return p.select("product_id", dates.year_month(F.col("m")).alias("year_month"),
                    k.alias("months_from_base"),
                    (F.col("list_price").cast("double") * F.pow(F.lit(1.0 + rate), k.cast("double")))
                    .alias("indexed_price"))


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Distinct lines renumbered 1..n within each order by product_id, then original line."""
    d = distinct_rows(raw_lines)
    w = Window.partitionBy("order_id").orderBy("product_id", "line")
    return d.select("order_id", F.row_number().over(w).cast("int").alias("new_line"), "line",
                    "product_id", "quantity", "unit_price", "discount_pct", "unit_cost")
