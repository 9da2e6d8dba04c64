"""Shares, ratios and thresholds right at their limits, and small baskets worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from conftest_star import make_star
from shelfmark import session
from shelfmark.operators import  kpis, quality

DAY = dt.date(2024, 1, 10)


def shops_with_margins(spark, margins):
    headers = [(i, DAY, i, "delivered") for i in range(1, len(margins) + 1)]
    return make_star(spark, headers, [(i, 1, 1, 1, m, "0", "0") for i, m in enumerate(margins, 1)])


def test_conflicting_lines_break_the_line_key(spark):
    lines = [(1, 1, 1, 1, "1", "0", "0"), (1, 1, 1, 2, "1", "0", "0"), (1, 2, 1, 1, "1", "0", "0"), (1, 2, 1, 1, "1", "0", "0")]
    star = make_star(spark, [(1, DAY, 1, "delivered")], lines)
    assert {r.rule: r.violations for r in quality.constraint_violations(star).collect()}["line_key"] == 2


def test_reps_with_nearly_equal_ratios_rank_apart(spark):
    rows = [(1, 1, "A", "N", Decimal("30000000.00"), Decimal("10000000.00")),
            (2, 2, "B", "N", Decimal("30000000.00"), Decimal("10000000.01"))]
    sales = spark.createDataFrame(rows, "order_id long, shop_id long, rep_name string, rep_zone string, "
                                        "net decimal(14,2), margin decimal(14,2)")
    for missing in ("quantity", "gross"):
        sales = sales.selectExpr("*", f"cast(1 as decimal(14,2)) {missing}")
    assert {r.rep_name: r.margin_rank for r in kpis.rep_performance(sales).collect()} == {"A": 2, "B": 1}


def baskets(spark, orders):
    """orders: {order_id: (shop_id, [product_id, ...])}"""
    headers = [(o, DAY, shop, "delivered") for o, (shop, _) in orders.items()]
    lines = [(o, i, p, 1, "1.00", "0", "0") for o, (_, products) in orders.items() for i, p in enumerate(products, 1)]
    return make_star(spark, headers, lines,
                     products=[(p, f"P{p}", c, "s", "b", 6, Decimal(1), Decimal(2)) for p, c in ((1, "x"), (2, "x"), (3, "y"), (4, "y"))])


def test_a_cluster_without_a_shared_folder_is_an_error():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session())
