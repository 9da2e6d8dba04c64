"""Writing jobs: reruns converge, layouts prune, snapshots switch whole."""

import os
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F
from shelfmark import session
from shelfmark.plans import jobs
from shelfmark.sources.star import Star


def test_load_star_twice_gives_the_same_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="star-")
    first = {r.table: r.rows for r in jobs.load_star(spark, sf0001, out).collect()}
    second = {r.table: r.rows for r in jobs.load_star(spark, sf0001, out).collect()}
    star = Star.read(spark, sf0001)
    assert first == second
    assert first["orders"] == star.order_headers.select("order_id").distinct().count()
    assert first["order_lines"] == star.order_lines.distinct().count()
    clean = Star.read_clean(spark, out)
    assert clean.delivered_sales.count() == star.delivered_sales.count()


def test_order_layout_reads_only_matching_months(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="layout-"), "orders")
    back = jobs.write_order_layout(spark, sf0001, out)
    star = Star.read(spark, sf0001)
    assert back.count() == star.orders.count() == back.select("order_id").distinct().count()
    ranged = jobs.read_order_range(spark, out, "2025-06-01", "2025-07-01")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year_month" in plan
    files = {r.f for r in ranged.select(F.input_file_name().alias("f")).collect()}
    assert files and all("year_month=2025-06" in f for f in files)
    want = star.orders.filter((F.col("order_date") >= "2025-06-01") & (F.col("order_date") < "2025-07-01"))
    assert ranged.count() == want.count()


def test_nightly_refresh_alerts_come_from_the_same_snapshot(spark, sf0001):
    base = tempfile.mkdtemp(prefix="nightly-")
    summary = jobs.nightly_refresh(spark, sf0001, base).collect()
    alerts = jobs.read_nightly(spark, base, "alerts")
    prof = jobs.read_nightly(spark, base, "profile")
    assert alerts.join(prof, "shop_id", "left_anti").count() == 0
    assert sum(r.cases for r in summary) == alerts.count()


def test_quarantine_splits_every_distinct_row(spark, sf0001):
    out = tempfile.mkdtemp(prefix="quarantine-")
    bad = jobs.quarantine_invalid_rows(spark, sf0001, out)
    star = Star.read(spark, sf0001)
    clean_h = spark.read.parquet(os.path.join(out, "clean_order_headers"))
    bad_h = bad.filter(F.col("source") == "order_headers").select("order_id", "loaded_at").distinct()
    assert clean_h.count() + bad_h.count() == star.order_headers.distinct().count()
    clean_l = spark.read.parquet(os.path.join(out, "clean_order_lines"))
    bad_l = bad.filter(F.col("source") == "order_lines").select("order_id", "line").distinct()
    assert clean_l.count() + bad_l.count() == star.order_lines.distinct().count()
    assert bad.filter(F.col("reason") == "bad_channel").join(
        star.order_headers.filter(F.col("order_channel").isin("presale", "whatsapp", "counter", "web")),
        ["order_id", "loaded_at"]).count() == 0


def test_star_loaded_from_clean_rows_holds_no_quarantined_row(spark, sf0001):
    clean, out = tempfile.mkdtemp(prefix="quarantine-"), tempfile.mkdtemp(prefix="star-")
    bad = jobs.quarantine_invalid_rows(spark, sf0001, clean)
    jobs.load_star(spark, sf0001, out, clean_dir=clean)
    star = Star.read_clean(spark, out)
    assert not bad.isEmpty() and not star.orders.isEmpty() and not star.lines.isEmpty()
    assert star.orders.join(bad.filter("source = 'order_headers'"), ["order_id", "loaded_at"]).isEmpty()
    assert star.lines.join(bad.filter("source = 'order_lines'"), ["order_id", "line"]).isEmpty()


def test_mart_build_twice_gives_the_same_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="mart-")
    first = {r.table: r.rows for r in jobs.analytics_mart_build(spark, sf0001, out).collect()}
    second = {r.table: r.rows for r in jobs.analytics_mart_build(spark, sf0001, out).collect()}
    star = Star.read(spark, sf0001)
    assert first == second and min(first.values()) >= 0
    assert first["star.delivered_sales"] == star.delivered_sales.count()
    profiles = spark.read.parquet(f"{out}/mart/customer_profile")
    assert profiles.count() == star.delivered_sales.select("shop_id").distinct().count()
    alerts = spark.read.parquet(f"{out}/mart/profile_alerts")
    assert alerts.join(profiles, "shop_id", "left_anti").isEmpty()


def test_mart_of_large_tables_moves_orders_once_and_gives_the_same_tables(spark, sf0001, monkeypatch):
    small, large = tempfile.mkdtemp(prefix="mart-"), tempfile.mkdtemp(prefix="mart-")
    want = {r.table: r.rows for r in jobs.analytics_mart_build(spark, sf0001, small).collect()}
    monkeypatch.setattr(session, "TASK_BYTES", 1000)
    tables = len(spark.catalog.listTables())
    assert {r.table: r.rows for r in jobs.analytics_mart_build(spark, sf0001, large).collect()} == want
    assert len(spark.catalog.listTables()) == tables
    for name in ("star/delivered_sales", "mart/customer_profile", "mart/rfm_scores", "mart/abc_shops", "mart/alert_board"):
        a, b = (spark.read.parquet(f"{out}/{name}") for out in (small, large))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    stored = jobs.store_star(Star.read(spark, sf0001), tempfile.mkdtemp(prefix="star-"))
    plan = stored.delivered_sales._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" not in plan
