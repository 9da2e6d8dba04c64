"""Jobs that write tables: the clean star, the month layout of orders, the
stored customer profile, the nightly refresh, the analytics mart and the
data-audit report.  Every job takes its output folder as an argument and
can be rerun after a stop: outputs are overwritten as a whole or written to
a new version that readers only see once committed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfmark.functions import dates
from shelfmark.operators import alerts, cohorts, identity, kpis, pareto, profile, quality, ranking, rfm
from shelfmark.plans import storage
from shelfmark.session import spread_tasks
from shelfmark.sources import schemas
from shelfmark.sources.star import Star

STAR_TABLES = ["sales_reps", "shops", "products", "holidays", "orders", "order_lines"]


def table_counts(spark: SparkSession, base: str, names: list[str]) -> DataFrame:
    """(table, rows) of tables stored under ``base``, read back from storage."""
    out = None
    for name in names:
        row = spark.read.parquet(f"{base.rstrip('/')}/{name}").agg(
            F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))
        out = row if out is None else out.unionByName(row)
    return out


def load_star(spark: SparkSession, data_dir: str, out_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Write the clean star: dimensions as given, current orders, distinct measured lines.

    Orphans and out-of-list values are kept for the audits.  Each table is
    overwritten whole, so a rerun (also after a stop) leaves the same tables.
    ``clean_dir`` names the output of :func:`quarantine_invalid_rows`; headers and
    lines are then taken from there, without the rows set aside.
    """
    star = Star.read(spark, data_dir)
    if clean_dir:
        base = clean_dir.rstrip("/")
        star = Star(spark, star.sales_reps, star.shops, star.products, star.holidays,
                    spark.read.parquet(f"{base}/clean_order_headers"), spark.read.parquet(f"{base}/clean_order_lines"))
    store_star(star, out_dir)
    return table_counts(spark, out_dir, STAR_TABLES)


def store_star(star: Star, out_dir: str) -> Star:
    """Write the six clean tables of ``star`` and return the star that reads them.

    Large tables of orders and lines are dealt into equal buckets by order, so that joining them moves no rows.
    """
    base = out_dir.rstrip("/")
    for name in ("sales_reps", "shops", "products", "holidays"):
        getattr(star, name).write.mode("overwrite").parquet(f"{base}/{name}")
    # Spark writes no file, and so no schema, for an empty table in buckets.
    buckets = None if star.order_headers.isEmpty() else spread_tasks(star.order_lines)
    if buckets:
        star = replace(star, order_headers=star.order_headers.repartition(buckets, "order_id"))
    orders = storage.store_sorted(star.orders, f"{base}/orders", ["order_id"], buckets)
    lines = storage.store_sorted(star.lines, f"{base}/order_lines", ["order_id", "line"], buckets)
    return replace(Star.read_clean(star.spark, base), clean_orders=orders, clean_lines=lines)


LAYOUT_SORT = ["year_month", "status", "order_date", "shop_id"]
LAYOUT_SCHEMA = StructType(schemas.ORDER_HEADERS.fields + [StructField("year_month", StringType())])


def write_order_layout(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store current orders partitioned by order month, sorted by status, date and shop.

    Range partitioning on the sort key spreads a busy month over several
    tasks and makes each file hold one sorted slice, so Parquet statistics
    skip row groups for status, date and shop filters.
    """
    orders = Star.read(spark, data_dir).orders.withColumn(
        "year_month", dates.year_month(F.col("order_date")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = orders.repartitionByRange(parts, *LAYOUT_SORT).sortWithinPartitions(*LAYOUT_SORT)
    laid.write.mode("overwrite").partitionBy("year_month").parquet(out_dir)
    return spark.read.schema(LAYOUT_SCHEMA).parquet(out_dir)


def read_order_range(spark: SparkSession, layout_dir: str, start: str, end: str) -> DataFrame:
    """Orders of a half-open date range from the month layout, reading only overlapping months."""
    first = F.date_format(F.lit(start).cast("date"), "yyyy-MM")
    last = F.date_format(F.date_sub(F.lit(end).cast("date"), 1), "yyyy-MM")
    df = spark.read.schema(LAYOUT_SCHEMA).parquet(layout_dir)
    return df.filter((F.col("year_month") >= first) & (F.col("year_month") <= last)
                     & (F.col("order_date") >= F.lit(start).cast("date"))
                     & (F.col("order_date") < F.lit(end).cast("date")))


def _profile_of(star: Star) -> DataFrame:
    return profile.customer_profile(star.delivered_sales, star.products, star.as_of())


def refresh_customer_profile(spark: SparkSession, data_dir: str, base_dir: str) -> DataFrame:
    """Rebuild the stored profile in full as a new committed version and return it read back."""
    star = Star.read(spark, data_dir)
    snap = _profile_of(star).withColumn("refreshed_at", F.current_timestamp().cast("timestamp_ntz"))
    target = f"{base_dir.rstrip('/')}/{storage.new_version()}"
    snap.write.parquet(target)
    return read_profile_snapshot(spark, base_dir)


def read_profile_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest committed profile snapshot."""
    path = storage.latest_version(spark, base_dir)
    if path is None:
        raise FileNotFoundError(f"no committed profile snapshot under {base_dir}")
    return spark.read.parquet(path).select(*profile.PROFILE_COLUMNS, "refreshed_at")


NIGHTLY_MARKER = "commit/_SUCCESS"


def nightly_refresh(spark: SparkSession, data_dir: str, base_dir: str) -> DataFrame:
    """Rebuild the profile snapshot, derive alerts and summary from it, commit all three together.

    The three tables go into one new version folder; a one-row commit table
    written last marks the version complete.  Readers take the latest
    complete version, so the snapshot and its alerts always match.  A run
    stopped part way leaves an incomplete version that readers ignore.
    """
    star = Star.read(spark, data_dir)
    version = f"{base_dir.rstrip('/')}/{storage.new_version()}"
    snap = _profile_of(star).withColumn("refreshed_at", F.current_timestamp().cast("timestamp_ntz"))
    snap.write.parquet(f"{version}/profile")
    stored = spark.read.parquet(f"{version}/profile")
    alerts_df = profile.profile_alerts(stored)
    alerts_df.write.parquet(f"{version}/alerts")
    profile.alert_summary(spark.read.parquet(f"{version}/alerts")).write.parquet(f"{version}/summary")
    spark.range(1).select(F.current_timestamp().cast("timestamp_ntz").alias("committed_at")) \
        .write.parquet(f"{version}/commit")
    return read_nightly(spark, base_dir, "summary")


def read_nightly(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A table (profile, alerts or summary) of the latest complete nightly refresh."""
    path = storage.latest_version(spark, base_dir, NIGHTLY_MARKER)
    if path is None:
        raise FileNotFoundError(f"no complete nightly refresh under {base_dir}")
    df = spark.read.parquet(f"{path}/{table}")
    if table == "summary":
        df = df.orderBy(F.col("total_impact").desc(), "alert_type", "severity")
    return df


def analytics_mart_build(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build the whole mart in one run: clean star, then KPIs, rankings, ABC, RFM, cohorts,
    profile and alerts, each written as a table.  Returns (table, rows) of everything written.

    The delivered sales rows are stored for the analyses of products.  Those of orders
    and shops only add up, so they read one row per order, kept shop by shop.  Segments
    and alerts come from the stored scores and profile.  Every table is overwritten
    whole, so reruns converge.
    """
    base = out_dir.rstrip("/")

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    star = store_star(Star.read(spark, data_dir), f"{base}/star")
    as_of = star.as_of()
    ds = store("star/delivered_sales", star.delivered_sales)
    orders = star.order_totals().persist()
    scores = store("mart/rfm_scores", rfm.rfm_scores(orders, as_of))
    prof = store("mart/customer_profile", profile.customer_profile(ds, star.products, as_of, orders))
    derived = {
        "monthly_dashboard": kpis.monthly_dashboard(orders),
        "kpi_monthly_view": kpis.kpi_monthly_view(orders),
        "rep_performance": kpis.rep_performance(orders),
        "top_products": ranking.top_products(ds),
        "top_products_per_category": ranking.top_products_per_category(ds),
        "abc_shops": pareto.classify_shops(orders).drop("_n", "_cum", "_total"),
        "abc_customer_summary": pareto.abc_customer_summary(orders),
        "abc_product_summary": pareto.abc_product_summary(ds, star.products),
        "rfm_segment_summary": rfm.rfm_segment_summary(scores),
        "cohort_counts": cohorts.cohort_counts(star.delivered_orders),
        "cohort_retention": cohorts.cohort_retention(star.delivered_orders, as_of),
        "customer_flow": cohorts.customer_flow(star.delivered_orders),
        "profile_alerts": profile.profile_alerts(prof),
        "alert_board": alerts.alert_board(orders, star.lines, star.delivered_orders, star.shops,
                                          star.products, as_of),
    }
    for name, df in derived.items():
        store(f"mart/{name}", df)
    orders.unpersist()
    star_counts = table_counts(spark, f"{base}/star", [*STAR_TABLES, "delivered_sales"])
    mart_counts = table_counts(spark, f"{base}/mart", ["rfm_scores", "customer_profile", *derived])
    return star_counts.withColumn("table", F.concat(F.lit("star."), "table")).unionByName(
        mart_counts.withColumn("table", F.concat(F.lit("mart."), "table")))


def quality_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole data audit as one report: one row per audit result row.

    Columns: section (the audit) and detail, the row's values as JSON.  A
    scheduler writes or mails it as it is.
    """
    star = Star.read(spark, data_dir)
    sections = {
        "dataset_overview": quality.dataset_overview(star),
        "status_breakdown": quality.status_breakdown(star.orders),
        "revenue_overstatement": quality.revenue_overstatement(star.sales),
        "zone_completeness": quality.completeness(star.shops, "zone"),
        "zero_price_lines": quality.zero_price_lines(star.lines),
        "negative_margin_causes": quality.negative_margin_causes(star.lines),
        "duplicate_shop_names": quality.duplicate_shop_names(star.shops),
        "orphan_records": quality.orphan_records(star),
        "inactive_weekdays": quality.inactive_weekdays(star.order_headers),
        "constraint_violations": quality.constraint_violations(star),
    }
    out = None
    for i, (name, df) in enumerate(sections.items()):
        part = df.select(F.lit(i).alias("_s"), F.lit(name).alias("section"),
                         F.to_json(F.struct(*df.columns)).alias("detail"))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("_s", "detail").drop("_s")


def table_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and megabytes of each input table, largest first."""
    out = None
    for name in schemas.RAW_TABLES:
        df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
        per_file = df.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path").agg(
            F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes"))
        row = per_file.agg(F.lit(name).alias("table"), F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
                           F.round(F.coalesce(F.sum("bytes"), F.lit(0)) / 1048576, 2)
                           .cast("decimal(12,2)").alias("mb"))
        out = row if out is None else out.unionByName(row)
    return out.orderBy(F.col("mb").desc(), "table")


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Set aside raw header and line rows that break a schema rule, with their reasons.

    Writes ``quarantine`` (source, order_id, line, loaded_at, reason) and the
    rows that break no rule as ``clean_order_headers`` and ``clean_order_lines``
    for the load; returns the quarantine table read back.  Outputs are
    overwritten whole, so a rerun gives the same tables.
    """
    star = Star.read(spark, data_dir)
    base = out_dir.rstrip("/")
    quality.quarantine_rows(star).write.mode("overwrite").parquet(f"{base}/quarantine")
    stored = spark.read.parquet(f"{base}/quarantine")
    headers, lines = quality.clean_rows(star, stored)
    headers.write.mode("overwrite").parquet(f"{base}/clean_order_headers")
    lines.write.mode("overwrite").parquet(f"{base}/clean_order_lines")
    return stored


def merge_duplicate_shops(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Move the orders of shops keyed twice to one id each; return every shop with its master and its orders.

    Writes ``shop_masters``, ``orders`` (current orders under their master's id) and
    ``shops_to_review`` (names found in several towns).  Fails if an order was lost or repeated
    on the way.  Tables are overwritten whole, so a rerun gives the same ones.
    """
    star = Star.read(spark, data_dir)
    base = out_dir.rstrip("/")
    identity.shop_masters(star.shops).write.mode("overwrite").parquet(f"{base}/shop_masters")
    masters = spark.read.parquet(f"{base}/shop_masters")
    identity.orders_of_masters(star.orders, masters).write.mode("overwrite").parquet(f"{base}/orders")
    check_orders_kept(star.order_headers, spark.read.parquet(f"{base}/orders"))
    (star.shops.join(masters.where("needs_review").select("shop_id", "master_id"), "shop_id")
     .write.mode("overwrite").parquet(f"{base}/shops_to_review"))
    counts = star.orders.groupBy("shop_id").agg(F.count(F.lit(1)).alias("orders"))
    return (masters.join(counts, "shop_id", "left")
            .select("shop_id", "master_id", "needs_review", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
            .orderBy("shop_id"))


def check_orders_kept(headers: DataFrame, stored: DataFrame) -> None:
    """Raise unless ``stored`` holds every order of ``headers`` exactly once."""
    known = headers.select("order_id").distinct().withColumn("known", F.lit(1))
    kept = stored.groupBy("order_id").agg(F.count(F.lit(1)).alias("kept"))
    wrong = known.join(kept, "order_id", "full").where("known is null or kept is null or kept != 1").count()
    if wrong:
        raise ValueError(f"{wrong} orders were lost, repeated or invented while shops were merged")
