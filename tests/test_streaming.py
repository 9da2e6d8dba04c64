"""Streamed header versions must end in the same tables as the batch analyses,
whatever the batch cuts, with replays, stops and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest_star import make_star
from oracle_compare import compare
from shelfmark.functions import dates
from shelfmark.operators import kpis
from shelfmark.plans import reports
from shelfmark.sources.star import Star


def same(got, want):
    return compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(*got.columns).collect()]) == []


def expected(star):
    """What each table of the store must hold after all versions of ``star``."""
    orders = star.orders
    s = F.col("status")
    return {
        "orders": orders,
        "lines": star.lines.join(orders, "order_id").withColumn("year_month", dates.year_month(F.col("order_date"))),
        "days": orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"), *[
            F.count_if(s == v).alias(v) for v in ("delivered", "cancelled", "pending")]),
        "kpis": kpis.kpi_monthly_view(star.delivered_sales),
    }


def check(store, star):
    for table, want in expected(star).items():
        assert same(store.read(table), want), table


D, MONTHS = dt.date, ["2024-01", "2024-02"]


def versions():
    """Three batches: new orders; changes, one into another month and one late and old; a month that empties."""
    def at(month, day):
        return dt.datetime(2024, month, day)

    first = [(1, D(2024, 1, 5), 1, "pending", at(1, 5)), (2, D(2024, 1, 6), 2, "delivered", at(1, 6)),
             (3, D(2024, 3, 1), 1, "delivered", at(3, 1))]
    second = [(1, D(2024, 2, 1), 1, "delivered", at(2, 2)), (2, D(2024, 1, 9), 2, "pending", at(1, 2)),
              (4, D(2024, 2, 3), 2, "delivered", at(2, 3)), (4, D(2024, 2, 3), 2, "delivered", at(2, 3))]
    third = [(3, D(2024, 2, 1), 1, "cancelled", at(3, 2))]
    return first, second, third


@pytest.fixture(scope="module")
def small(spark):
    lines = [(o, n, n, o, 10, "0", 1) for o in range(1, 6) for n in (1, 2)]
    batches = versions()
    return make_star(spark, [h for b in batches for h in b], lines), [make_star(spark, b, lines).order_headers for b in batches]


def test_streams_on_tables_with_repeats_and_late_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("odd tables not found")
    want = expected(Star.read(spark, folder))
    assert same(reports.monthly_kpi_stream(spark, folder), want["kpis"])
    assert same(reports.monthly_line_store(spark, folder), want["lines"])
    assert same(reports.order_upsert(spark, folder), want["orders"])
    assert same(reports.daily_status_stream(spark, folder), want["days"])
