"""The star schema: raw extracts, clean lines, current orders and sales rows.

Everything here is lazy.  ``Star.read`` only declares scans; each analysis
pulls the columns it needs and Catalyst prunes the rest down to the Parquet
reader.

Scale notes
-----------
* Current orders: a ``row_number`` over ``order_id`` by ``loaded_at``
  descending keeps the latest header version; Spark limits each order to one
  row before the shuffle and reads only the header columns a query uses.
* Lines: exact repeats collapse with ``distinct``; the rows are first
  hash-partitioned on ``order_id`` so the distinct needs no second shuffle
  and the join with current orders reuses the same partitioning.
* Sales rows: orders meet shops first (orders are about a quarter of the
  lines), then lines on ``order_id``.  Products and reps are small
  dimensions that Spark broadcasts by its size check; shops are broadcast
  only while they stay under that size, otherwise the join is a shuffle
  join whose hot keys AQE splits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions import dates, money
from shelfmark.session import spread
from shelfmark.sources import schemas

#: Money of a whole order: the widest decimal that Spark keeps in eight bytes.
ORDER_MONEY = "decimal(18,2)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw extract ``{data_dir}/{name}.parquet`` with its declared schema."""
    schema = schemas.RAW_TABLES[name]
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Add gross, net and margin, each exact and rounded to cents per line."""
    q, p, d, c = F.col("quantity"), F.col("unit_price"), F.col("discount_pct"), F.col("unit_cost")
    return lines.withColumns({
        "gross": money.gross(q, p),
        "net": money.net(q, p, d),
        "margin": money.margin(q, p, d, c),
    })


def distinct_lines(raw_lines: DataFrame) -> DataFrame:
    """Order lines with repeats collapsed, partitioned by order_id.

    Rows equal in (order_id, line) are copies, so the key alone decides and
    columns that a query does not use never move.  The number of tasks grows with
    the table, so that no task has to hold more keys when there are more lines.
    """
    return spread(raw_lines, "order_id").dropDuplicates(["order_id", "line"])


def distinct_rows(raw_lines: DataFrame) -> DataFrame:
    """Order lines that differ in any column, partitioned by order_id into as many tasks as :func:`distinct_lines`."""
    return spread(raw_lines, "order_id").distinct()


def current_orders(headers: DataFrame) -> DataFrame:
    """For each order_id, the header version with the latest loaded_at.

    Versions equal in (order_id, loaded_at) are copies, so the first row of
    each order by loaded_at descending is well defined.  Written as a
    row_number filter, Spark keeps only the first row per order before the
    shuffle (window group limit) and prunes header columns a query does not use.
    """
    latest = Window.partitionBy("order_id").orderBy(F.col("loaded_at").desc())
    return (headers.withColumn("_v", F.row_number().over(latest)).filter(F.col("_v") == 1)
            .select("order_id", "order_date", "shop_id", "rep_id", "order_channel", "status", "loaded_at"))


@dataclass
class Star:
    """The six raw extracts of one data folder and the clean views over them."""

    spark: SparkSession
    sales_reps: DataFrame
    shops: DataFrame
    products: DataFrame
    holidays: DataFrame
    order_headers: DataFrame
    order_lines: DataFrame
    clean_orders: DataFrame | None = None
    clean_lines: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Star":
        """The raw extracts of ``data_dir``, each read with its declared schema."""
        return cls(spark, *(read_table(spark, data_dir, n) for n in schemas.RAW_TABLES))

    @classmethod
    def read_clean(cls, spark: SparkSession, clean_dir: str) -> "Star":
        """A star written by the load job: current orders and measured lines already stored."""
        base = clean_dir.rstrip("/")
        dims = [spark.read.parquet(f"{base}/{n}") for n in ("sales_reps", "shops", "products", "holidays")]
        orders = spark.read.parquet(f"{base}/orders")
        lines = spark.read.parquet(f"{base}/order_lines")
        raw_lines = lines.select(*[f.name for f in schemas.ORDER_LINES.fields])
        return cls(spark, *dims, orders, raw_lines, clean_orders=orders, clean_lines=lines)

    # ---- clean facts -------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        """Distinct order lines with gross, net and margin."""
        if self.clean_lines is not None:
            return self.clean_lines
        return with_line_measures(distinct_lines(self.order_lines))

    @cached_property
    def orders(self) -> DataFrame:
        """Current orders: one row per order_id, its latest header version."""
        if self.clean_orders is not None:
            return self.clean_orders
        return current_orders(self.order_headers)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        return self.orders.filter(F.col("status") == schemas.DELIVERED)

    # ---- sales rows ----------------------------------------------------
    def sales_rows(self, delivered_only: bool = False) -> DataFrame:
        """Lines inner-joined to current orders, shops, products and reps.

        Rows whose order, shop, product or rep is missing drop.  With
        ``delivered_only`` the status filter is applied to current orders
        before any join.
        """
        orders = self.delivered_orders if delivered_only else self.orders
        products = self.products.select("product_id", F.col("name").alias("product_name"),
                                        "category", "subcategory", "brand")
        return self.lines.join(self._with_shop_and_rep(orders), "order_id").join(products, "product_id")

    def _with_shop_and_rep(self, orders: DataFrame) -> DataFrame:
        shops = self.shops.select("shop_id", "legal_name", F.col("channel"), "town",
                                  F.col("zone"))
        reps = self.sales_reps.select("rep_id", F.col("name").alias("rep_name"),
                                      F.col("zone").alias("rep_zone"))
        return orders.join(shops, "shop_id").join(reps, "rep_id")

    @cached_property
    def sales(self) -> DataFrame:
        """Every sales row, all statuses."""
        return self.sales_rows(False)

    @cached_property
    def delivered_sales(self) -> DataFrame:
        """Sales rows of delivered current orders."""
        return self.sales_rows(True)

    def order_totals(self) -> DataFrame:
        """Delivered orders with shop, rep, the sums of their sales rows and the number of these ``rows``.

        The sums keep the names of the columns they add up, so an analysis that only adds up
        orders or shops gives the same result over these rows as over the delivered sales rows.
        A merge join brings each shop's orders together, so that over the stored result
        such an analysis moves hardly any rows; Spark splits a shop that has very many.
        """
        sold = (self.lines.join(self.products.select("product_id"), "product_id").groupBy("order_id").agg(
            F.sum("quantity").alias("quantity"), F.sum("discount_pct").alias("discount_pct"),
            *[F.sum(c).cast(ORDER_MONEY).alias(c) for c in ("gross", "net", "margin")],
            F.count(F.lit(1)).alias("rows")))
        orders = self.delivered_orders.select("order_id", "order_date", "shop_id", "rep_id").join(sold, "order_id")
        return self._with_shop_and_rep(orders.hint("merge"))

    # ---- scalars --------------------------------------------------------
    def as_of(self) -> Column:
        """Latest order_date among delivered current orders, as a scalar subquery."""
        return self.delivered_orders.agg(F.max("order_date")).scalar()

    def latest_order_date(self) -> Column:
        """Latest order_date of any current order, any status."""
        return self.orders.agg(F.max("order_date")).scalar()


def sales_view(star: Star) -> DataFrame:
    """Every sales row denormalised with order, shop, product, rep and calendar columns."""
    s = star.sales
    d = F.col("order_date")
    return s.select(
        "order_id", "line", "order_date",
        dates.year_month(d).alias("year_month"),
        F.quarter(d).cast("int").alias("quarter"),
        dates.weekday(d).cast("int").alias("weekday"),
        "shop_id", "legal_name", F.col("channel").alias("shop_channel"), "town", "zone",
        "rep_id", "rep_name", "rep_zone", "order_channel", "status",
        "product_id", "product_name", "category", "subcategory", "brand",
        "quantity", "unit_price", "discount_pct", "gross", "net", "margin",
    )
