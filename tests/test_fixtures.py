"""Hand-made boundary cases: rounding, ties, class cuts, tiles, gaps and windows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest_star import make_star
from shelfmark.operators import  cohorts
from shelfmark.operators.ordering import global_positions
from shelfmark.sources.star import with_line_measures

D = dt.date


def test_line_measures_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(3, Decimal("10.05"), Decimal("0.050"), Decimal("8.00")),
                                (5, Decimal("0.00"), Decimal("0.000"), Decimal("2.50"))],
                               "quantity int, unit_price decimal(12,2), discount_pct decimal(4,3), unit_cost decimal(12,2)")
    rows = with_line_measures(df).select("gross", "net", "margin").collect()
    assert rows[0] == (Decimal("30.15"), Decimal("28.64"), Decimal("4.64"))
    assert rows[1] == (Decimal("0.00"), Decimal("0.00"), Decimal("-12.50"))


def test_rank_and_dense_rank_with_ties(spark):
    df = spark.createDataFrame([(1, 9), (2, 7), (3, 7), (4, 5)], "id long, v long")
    rows = global_positions(df, [("v", False), ("id", True)], rank_on="v").orderBy("id").collect()
    assert [r._rank for r in rows] == [1, 2, 2, 4]
    assert [r._dense for r in rows] == [1, 2, 2, 3]


def test_customer_flow_new_retained_reactivated(spark):
    star = make_star(spark, [(1, D(2024, 1, 5), 7, "delivered"), (2, D(2024, 2, 5), 7, "delivered"),
                             (3, D(2024, 4, 5), 7, "delivered")], [])
    rows = {r.month: r for r in cohorts.customer_flow(star.delivered_orders).collect()}
    assert (rows["2024-01"].new, rows["2024-01"].retained, rows["2024-01"].leaving) == (1, None, 0)
    assert (rows["2024-02"].retained, rows["2024-02"].leaving) == (1, 1)
    assert (rows["2024-04"].reactivated, rows["2024-04"].leaving) == (1, 1)


def test_latest_header_version_wins_and_repeats_collapse(spark):
    t = dt.datetime
    headers = [(1, D(2024, 1, 1), 7, "pending", t(2024, 1, 1, 20)),
               (1, D(2024, 1, 1), 7, "delivered", t(2024, 1, 3, 20)),
               (1, D(2024, 1, 1), 7, "delivered", t(2024, 1, 3, 20))]
    lines = [(1, 1, 1, 2, 10, 0, 1), (1, 1, 1, 2, 10, 0, 1)]
    star = make_star(spark, headers, lines)
    assert [tuple(r) for r in star.orders.select("order_id", "status").collect()] == [(1, "delivered")]
    assert star.lines.count() == 1
    assert star.delivered_sales.agg(F.sum("net")).collect()[0][0] == Decimal("20.00")
