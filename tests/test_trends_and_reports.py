"""Trend analyses, table reports and percentages, on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest_star import make_star
from shelfmark.functions.money import pct, ratio
from shelfmark.operators import approx, trends
from shelfmark.plans import jobs, reports
from shelfmark.sources import schemas

D = dt.date


def test_price_drift_separates_price_from_mix(spark):
    headers = [(1, D(2024, 1, 10), 7, "delivered"), (2, D(2024, 2, 10), 7, "delivered")]
    star = make_star(spark, headers, [(1, 1, 1, 1, 10, 0, 0), (1, 2, 2, 1, 20, 0, 0),
                                      (2, 1, 1, 1, 10, 0, 0), (2, 2, 2, 3, 22, 0, 0)])
    january, february = trends.category_price_drift(star.delivered_sales).collect()
    assert (january.avg_price, january.price_change) == (15, None)
    # 76 for 4 units is 19 each.  The dearer product rose by 2 on 3 of 4 units; the rest is mix.
    assert (february.avg_price, february.price_change, february.price_effect, february.mix_effect, february.change_pct) \
        == (19, 4, Decimal("1.50"), Decimal("2.50"), Decimal("26.7"))


def test_channel_migration_lists_only_shops_that_moved(spark):
    before, recent = D(2023, 6, 1), D(2024, 6, 1)
    headers = [(1, before, 7, "delivered"), (2, recent, 7, "delivered"), (3, before, 8, "delivered"), (5, recent, 8, "delivered")]
    star = make_star(spark, headers, [(h[0], 1, 1, 1, 100, 0, 0) for h in headers])
    sales = star.delivered_sales.withColumn("order_channel", F.when(F.col("order_id") == 1, " Presale").otherwise("web"))
    (row,) = trends.shop_channel_migration(sales, F.lit(D(2024, 6, 30))).collect()
    assert (row.shop_id, row.from_channel, row.to_channel, row.moved_pct) == (7, "presale", "web", 100)


def test_holiday_effect_compares_the_same_weekday(spark):
    headers = [(1, D(2024, 1, 9), 7, "delivered"), (2, D(2024, 1, 16), 7, "delivered"), (3, D(2024, 1, 18), 7, "delivered")]
    star = make_star(spark, headers, [(1, 1, 1, 1, 100, 0, 0), (2, 1, 1, 1, 50, 0, 0), (3, 1, 1, 1, 10, 0, 0)],
                     holidays=[(D(2024, 1, 17), "Midweek")])
    got = {r.side: r for r in trends.holiday_effect(star.delivered_sales, star.holidays).collect()}
    assert (got["before"].revenue, got["before"].normal_revenue, got["before"].effect_pct) == (50, 100, -50)
    assert (got["after"].revenue, got["after"].normal_revenue, got["after"].effect_pct) == (10, 0, None)


def test_sales_across_zone_borders(spark):
    star = make_star(spark, [(1, D(2024, 1, 9), 7, "delivered")], [(1, 1, 1, 1, 10, 0, 0)],
                     reps=[(1, "Rep, One", "South", D(2010, 1, 1))])
    (row,) = trends.rep_zone_coverage(star.delivered_sales, star.sales_reps).collect()
    assert tuple(row) == ("South", 0, 0, 1, 10)


def test_product_reach_of_few_shops_is_exact(spark):
    headers = [(i, D(2024, 1, 9), i % 3, "delivered") for i in range(9)]
    star = make_star(spark, headers, [(i, 1, 1, 1, 10, 0, 0) for i in range(9)])
    assert [tuple(r) for r in approx.approx_product_reach(star.delivered_sales).collect()] == [(1, 3.0)]


def test_reports_over_stored_tables(spark, tmp_path):
    headers = [(i, D(2024, 1, 9), 7, "delivered") for i in range(4)]
    star = make_star(spark, headers, [(i, 1, 1, 1, 10 * (i > 0), 0, 0) for i in range(4)])
    for name in schemas.RAW_TABLES:
        getattr(star, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = {r["table"]: r.rows for r in jobs.table_footprint(spark, str(tmp_path)).collect()}
    assert rows == {"sales_reps": 1, "shops": 1, "products": 1, "holidays": 0, "order_headers": 4, "order_lines": 4}
    audit = jobs.quality_audit_report(spark, str(tmp_path))
    assert audit.columns == ["section", "detail"]
    found = [r.section for r in audit.collect()]
    assert found[0] == "dataset_overview" and {"status_breakdown", "zero_price_lines"} <= set(found)


def test_a_percentage_just_under_a_half_rounds_down(spark):
    sums = spark.sql("select cast(499999999.99 as decimal(34,2)) n, cast(1000000000000 as decimal(34,2)) d")
    row = sums.select(pct(F.col("n"), F.col("d")).alias("p"), F.round(ratio(F.col("n") * 100, F.col("d")), 1).alias("r")).first()
    assert (row.p, row.r) == (0, 0)


def test_named_views_answer_sql(spark, data_root):
    listed = {r["view"]: r.rows for r in reports.sql_views(spark, f"{data_root}/sf0.001").collect()}
    assert set(listed) == {"sales", "rfm_scores", "kpi_monthly_view", "profile_alerts"}
    for view, rows in listed.items():
        assert spark.sql(f"select count(*) n from {view}").first().n == rows
    assert listed["sales"] > listed["rfm_scores"] > 0
