"""Data-quality audits over the raw extracts and the clean star (all statuses).

Each audit is one aggregation pass; one-row results combine several
aggregates through scalar subqueries, which Spark runs as separate small
jobs and broadcasts as constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import dates
from shelfmark.functions.money import pct, rounded
from shelfmark.functions.text import folded_name
from shelfmark.session import spread
from shelfmark.sources import schemas
from shelfmark.sources.star import Star, distinct_rows


def _one_row(spark: SparkSession, **cols) -> DataFrame:
    return spark.range(1).select(*[c.alias(n) for n, c in cols.items()])


def dataset_overview(star: Star) -> DataFrame:
    """Shops, products, distinct orders, distinct lines and the order-date span."""
    h = star.order_headers
    return _one_row(
        star.spark,
        shops=star.shops.agg(F.count(F.lit(1))).scalar(),
        products=star.products.agg(F.count(F.lit(1))).scalar(),
        orders=h.agg(F.count_distinct("order_id")).scalar(),
        lines=distinct_rows(star.order_lines).agg(F.count(F.lit(1))).scalar(),
        first_order=h.agg(F.min("order_date")).scalar(),
        last_order=h.agg(F.max("order_date")).scalar(),
    )


def status_breakdown(orders: DataFrame) -> DataFrame:
    """Current orders by status and the share that cannot be billed."""
    s = F.col("status")
    return orders.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "delivered").alias("delivered"),
        F.count_if(s == "cancelled").alias("cancelled"),
        F.count_if(s == "pending").alias("pending"),
        pct(F.count_if(~(s == "delivered")), F.count(F.lit(1)), 2, 5).alias("pct_not_billable"),
    )


def revenue_overstatement(sales: DataFrame) -> DataFrame:
    """Revenue with and without the delivered filter, and the error of forgetting it."""
    delivered = F.col("status") == schemas.DELIVERED
    not_delivered = F.sum(F.when(~delivered, F.col("net")))
    return sales.agg(
        rounded(F.sum("net"), 0, 18).alias("total_unfiltered"),
        rounded(F.sum(F.when(delivered, F.col("net"))), 0, 18).alias("total_delivered"),
        rounded(not_delivered, 0, 18).alias("overstatement"),
        pct(F.coalesce(not_delivered, F.lit(0)), F.sum("net"), 2, 7).alias("pct_error"),
    )


def completeness(df: DataFrame, column: str) -> DataFrame:
    """Rows, filled, missing and % missing of one column (only NULL is missing)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(column).alias("filled"),
        F.count_if(F.col(column).isNull()).alias("missing"),
        pct(F.count_if(F.col(column).isNull()), F.count(F.lit(1)), 2, 5).alias("pct_missing"),
    )


def zero_price_lines(lines: DataFrame) -> DataFrame:
    """Lines priced 0, their share of all distinct lines and the orders they touch."""
    zero = F.col("unit_price") == 0
    return lines.agg(
        F.count_if(zero).alias("zero_price_lines"),
        pct(F.count_if(zero), F.count(F.lit(1)), 3, 6).alias("pct_of_lines"),
        F.count_distinct(F.when(zero, F.col("order_id"))).alias("orders_affected"),
    )


def negative_margin_causes(lines: DataFrame) -> DataFrame:
    """Money-losing lines by cause (zero price or discount below cost) and margin lost."""
    cause = F.when(F.col("unit_price") == 0, "zero_price").otherwise("discount_below_cost")
    return (lines.filter(F.col("margin") < 0).groupBy(cause.alias("cause"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("margin").alias("m"))
            .select("cause", "lines", rounded(F.col("m"), 0, 18).alias("margin_lost"))
            .orderBy("margin_lost", "cause"))


def _ids_text(ids) -> F.Column:
    return F.array_join(F.transform(F.sort_array(ids), lambda x: x.cast("string")), ",")


def duplicate_names(df: DataFrame, n: int = 15, with_towns: bool = True,
                    count_name: str = "shops", name_col: str = "legal_name", id_col: str = "shop_id",
                    attr_col: str = "town") -> DataFrame:
    """Names (ignoring case and accents) held by more than one row of ``df``.

    Per name group: the smallest name by code point, the row count, the ids
    in numeric order and (optionally) the distinct ``attr_col`` values in
    code-point order.  Groups are counted first and only the ``n`` largest
    collect their ids, so the lists built are exactly the ones reported.
    """
    keyed = df.withColumn("_key", folded_name(F.col(name_col)))
    groups = (keyed.groupBy("_key")
              .agg(F.count(F.lit(1)).alias(count_name), F.min(name_col).alias("name"))
              .filter(F.col(count_name) > 1)
              .orderBy(F.col(count_name).desc(), "name", "_key").limit(n))
    members = keyed.join(groups.select("_key"), "_key", "left_semi")
    aggs = [F.collect_list(id_col).alias("_ids")]
    if with_towns:
        aggs.append(F.collect_set(attr_col).alias("_attrs"))
    lists = members.groupBy("_key").agg(*aggs)
    out = groups.join(lists, "_key")
    cols = ["name", count_name, _ids_text(F.col("_ids")).alias(f"{id_col}s")]
    if with_towns:
        cols.append(F.array_join(F.sort_array("_attrs"), ",").alias(f"{attr_col}s"))
    return out.select(*cols).orderBy(F.col(count_name).desc(), "name")


def duplicate_shop_names(shops: DataFrame, n: int = 15) -> DataFrame:
    """Shop names held by several ids, with ids and towns; largest groups first."""
    return duplicate_names(shops, n, with_towns=True, count_name="shops")


def duplicate_name_ids(shops: DataFrame, n: int = 10) -> DataFrame:
    """The most repeated shop names with how often they occur and their ids."""
    return duplicate_names(shops, n, with_towns=False, count_name="times")


def orphan_records(star: Star) -> DataFrame:
    """Broken links, zeros kept: orders without shop, lines without product, orders without lines."""
    orders = star.orders
    with_lines = spread(star.order_lines.select("order_id"), "order_id", source=star.order_lines)
    checks = [
        ("orders_without_shop", orders.join(star.shops, "shop_id", "left_anti")),
        ("lines_without_product", star.lines.join(star.products, "product_id", "left_anti")),
        ("orders_without_lines", orders.join(with_lines, "order_id", "left_anti")),
    ]
    rows = [star.spark.range(1).select(F.lit(i).alias("_i"), F.lit(name).alias("check"),
                                       df.agg(F.count(F.lit(1))).scalar().alias("records"))
            for i, (name, df) in enumerate(checks)]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.orderBy("_i").select("check", "records")


def day_span(headers: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest order_date of any header row."""
    return headers.agg(F.explode(F.sequence(F.min("order_date"), F.max("order_date"))).alias("day"))


def inactive_weekdays(headers: DataFrame) -> DataFrame:
    """Days without any order row, counted per weekday; weekdays with none are absent."""
    days = day_span(headers)
    active = headers.select(F.col("order_date").alias("day")).distinct()
    idle = days.join(active, "day", "left_anti")
    return (idle.groupBy(dates.weekday(F.col("day")).cast("int").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("inactive_days"))
            .select("weekday", dates.day_name(F.col("weekday")).alias("day_name"), "inactive_days")
            .orderBy("weekday"))


def _not_in(col: str, values: list[str]) -> F.Column:
    return ~F.coalesce(F.col(col).isin(values), F.lit(False))


def constraint_violations(star: Star) -> DataFrame:
    """Rows breaking each declared key, value-list and foreign-key rule; ten rows, zeros kept."""
    def repeated(df: DataFrame, *keys: str) -> DataFrame:
        return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
                .filter(F.col("c") > 1).agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint")))

    def count(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)))

    # Whole rows decide: two lines that share a key but differ both count.
    orders, lines = star.orders, distinct_rows(star.order_lines)
    rules = [
        ("shop_key", repeated(star.shops, "shop_id")),
        ("product_key", repeated(star.products, "product_id")),
        ("line_key", repeated(lines, "order_id", "line")),
        ("shop_channel", count(star.shops.filter(_not_in("channel", schemas.SHOP_CHANNELS)))),
        ("order_channel", count(orders.filter(_not_in("order_channel", schemas.ORDER_CHANNELS)))),
        ("order_status", count(orders.filter(_not_in("status", schemas.ORDER_STATUSES)))),
        ("order_shop", count(orders.join(star.shops, "shop_id", "left_anti"))),
        ("order_rep", count(orders.join(star.sales_reps, "rep_id", "left_anti"))),
        ("line_order", count(lines.join(star.order_headers.select("order_id"), "order_id", "left_anti"))),
        ("line_product", count(lines.join(star.products, "product_id", "left_anti"))),
    ]
    out = None
    for i, (name, df) in enumerate(rules):
        row = star.spark.range(1).select(F.lit(i).alias("_i"), F.lit(name).alias("rule"),
                                         df.scalar().cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out.orderBy("_i").select("rule", "violations")


def quarantine_rows(star: Star) -> DataFrame:
    """One row per distinct raw header or line row and each rule it breaks.

    Header rules: bad_channel, bad_status, unknown_shop, unknown_rep.
    Line rules: unknown_product, unknown_order, bad_quantity, negative_money,
    bad_discount.  Comparisons are exact ('Web' is a bad channel).
    """
    shop_ids = star.shops.select("shop_id", F.lit(True).alias("_shop_ok")).distinct()
    rep_ids = star.sales_reps.select("rep_id", F.lit(True).alias("_rep_ok")).distinct()
    prod_ids = star.products.select("product_id", F.lit(True).alias("_prod_ok")).distinct()
    order_ids = star.order_headers.select("order_id", F.lit(True).alias("_order_ok")).distinct()

    h = (star.order_headers.distinct()
         .join(shop_ids, "shop_id", "left").join(rep_ids, "rep_id", "left"))
    h_reasons = F.array(
        F.when(_not_in("order_channel", schemas.ORDER_CHANNELS), F.lit("bad_channel")),
        F.when(_not_in("status", schemas.ORDER_STATUSES), F.lit("bad_status")),
        F.when(F.col("_shop_ok").isNull(), F.lit("unknown_shop")),
        F.when(F.col("_rep_ok").isNull(), F.lit("unknown_rep")),
    )
    headers_bad = h.select(
        F.lit("order_headers").alias("source"), "order_id",
        F.lit(None).cast("smallint").alias("line"), "loaded_at",
        F.explode(F.filter(h_reasons, lambda r: r.isNotNull())).alias("reason"))

    # Dealt by order once: repeats meet there, and so do lines and their order.
    ln = (distinct_rows(star.order_lines)
          .join(prod_ids, "product_id", "left").join(order_ids, "order_id", "left"))
    l_reasons = F.array(
        F.when(F.col("_prod_ok").isNull(), F.lit("unknown_product")),
        F.when(F.col("_order_ok").isNull(), F.lit("unknown_order")),
        F.when(F.col("quantity") < 1, F.lit("bad_quantity")),
        F.when((F.col("unit_price") < 0) | (F.col("unit_cost") < 0), F.lit("negative_money")),
        F.when((F.col("discount_pct") < 0) | (F.col("discount_pct") >= 1), F.lit("bad_discount")),
    )
    lines_bad = ln.select(
        F.lit("order_lines").alias("source"), "order_id", "line",
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
        F.explode(F.filter(l_reasons, lambda r: r.isNotNull())).alias("reason"))
    return headers_bad.unionByName(lines_bad)


def clean_rows(star: Star, quarantine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct raw header and line rows that are not in ``quarantine``, for the load.

    Keys compare with NULL equal to NULL, so a bad row without a full key stays out too.
    """
    def without(rows: DataFrame, source: str, *keys: str) -> DataFrame:
        bad = (quarantine.filter(F.col("source") == source)
               .select(*[F.col(k).alias(f"_bad_{k}") for k in keys]).distinct())
        return rows.distinct().join(bad, [F.col(k).eqNullSafe(F.col(f"_bad_{k}")) for k in keys], "left_anti")

    return (without(star.order_headers, "order_headers", "order_id", "loaded_at"),
            without(star.order_lines, "order_lines", "order_id", "line"))
