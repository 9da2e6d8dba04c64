"""Physical plans: no cartesian products, no Python in the hot path, pruned scans,
and no window that moves a whole shop or product table into one task."""

import re

import pytest

from shelfmark import session
from shelfmark.operators import quality
from shelfmark.operators.ordering import local_numbering
from shelfmark.plans import reports
from shelfmark.sources.star import Star, distinct_lines

SALES_QUERIES = ["monthly_dashboard", "kpi_monthly_view", "customer_profile", "rfm_scores",
                 "abc_customer_summary", "pareto_thresholds", "product_reach_ranks", "ticket_percentiles",
                 "alert_board", "product_pairs", "next_best_product", "dormant_customers", "spend_drop",
                 "cohort_retention", "customer_flow", "top_products", "high_volume_low_margin"]


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SALES_QUERIES)
def test_plan_shape(spark, sf0001, name):
    plan = _plan(getattr(reports, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def _scanned_columns(plan: str, table: str) -> list[set[str]]:
    scans = [ln for ln in plan.splitlines() if "FileScan" in ln and f"{table}.parquet" in ln]
    return [{c.strip().split("#")[0] for c in re.search(r"FileScan parquet \[([^\]]*)\]", ln).group(1).split(",")}
            for ln in scans]


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(reports.order_channel_counts(spark, sf0001))
    cols = _scanned_columns(plan, "order_headers")
    assert cols and all(c == {"order_id", "shop_id", "order_channel", "loaded_at"} for c in cols)
    plan = _plan(reports.status_breakdown(spark, sf0001))
    cols = _scanned_columns(plan, "order_headers")
    assert cols and all(c == {"order_id", "status", "loaded_at"} for c in cols)


def test_latest_version_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(reports.status_breakdown(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_orders_window_by_bucket(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS v")
    local = local_numbering(df, [("v", False), ("id", True)], cumulate="v", rank_on="v", buckets=4)
    plan = _plan(local)
    windows = [ln for ln in plan.splitlines() if "Window [" in ln]
    assert windows and all("_bucket" in ln for ln in windows)
    assert "rangepartitioning" in plan and "SinglePartition" not in plan


def test_a_task_gets_no_more_lines_when_the_table_grows(spark, tmp_path, monkeypatch):
    spark.range(40_000).selectExpr("id div 4 AS order_id", "cast(id % 4 AS smallint) AS line", "id % 9 AS product_id").write.parquet(f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{tmp_path}/lines")
    monkeypatch.setattr(session, "TASK_BYTES", 1000, raising=False)
    found = distinct_lines(lines)
    sizes = [n for n in found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]
    assert sum(sizes) == 40_000 and max(sizes) < 4_000


@pytest.mark.parametrize("audit", [quality.dataset_overview, quality.constraint_violations])
def test_audits_of_whole_lines_deal_them_by_table_size(spark, sf0001, monkeypatch, audit):
    monkeypatch.setattr(session, "TASK_BYTES", 1000)
    plan = audit(Star.read(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan
