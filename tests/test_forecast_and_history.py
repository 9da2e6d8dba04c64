"""Forecast, restatement, survival, merged shops and buyer sketches against plain counts and hand-worked rows."""

import datetime as dt
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest_star import make_star
from oracle_compare import duck
from shelfmark.operators import forecast, identity, restatement, sketches, survival
from shelfmark.plans import jobs, reports
from shelfmark.sources.star import Star

D = dt.date
SALE = "shop_id long, channel string, order_date date, order_channel string, product_id long, quantity int"


def test_backtest_beats_last_years_demand(spark, sf001):
    star = Star.read(spark, sf001)
    rows = forecast.demand_forecast(star.delivered_sales, star.as_of())
    sums = (rows.where("kind = 'backtest'").join(star.products.select("product_id", "category"), "product_id")
            .groupBy("category", "year_month").agg(*[F.sum(c).alias(c) for c in ("forecast", "last_year", "actual")]))
    errors = sums.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("last_year") - F.col("actual")))).first()
    assert errors[0] < 0.7 * errors[1]
    assert rows.groupBy("product_id").count().where("count != 15").isEmpty()
    assert rows.where("forecast is null or forecast < 0 or forecast = double('infinity') or isnan(forecast)").isEmpty()


def sales(spark, rows):
    return spark.createDataFrame(rows, SALE)


def test_later_sales_change_no_backtest_forecast(spark):
    rows = [(1, "k", D(2022 + m // 12, m % 12 + 1, 28), "web", p, 10 * (m + 1) + p) for m in range(36) for p in (1, 2)]
    changed = [(*r[:5], r[5] * (50 if r[2] >= D(2024, 1, 1) else 1)) for r in rows]

    def backtest(values):
        frame = sales(spark, values)
        out = forecast.demand_forecast(frame, frame.agg(F.max("order_date")).scalar()).collect()
        return {(r.product_id, r.year_month): r for r in out if r.kind == "backtest"}, [r for r in out if r.kind == "forecast"]

    before, coming = backtest(rows)
    after, _ = backtest(changed)
    assert {k: r.forecast for k, r in before.items()} == pytest.approx({k: r.forecast for k, r in after.items()})
    assert [r.year_month for r in coming if r.product_id == 1] == ["2025-01", "2025-02", "2025-03"]
    row = before[1, "2024-01"]
    assert (row.actual, row.last_year) == (251, 131) and all(r.actual is None for r in coming)


def test_steady_growth_is_continued_exactly(spark):
    rows = [(1, "k", D(2022 + m // 12, m % 12 + 1, 1), "web", 1, 1000 * 2 ** (m // 12)) for m in range(36)]
    frame = sales(spark, rows)
    out = {r.year_month: r for r in forecast.demand_forecast(frame, frame.agg(F.max("order_date")).scalar()).collect()}
    assert out["2024-06"].forecast == pytest.approx(4000) and out["2025-01"].forecast == pytest.approx(8000)


def test_a_short_history_still_gives_finite_forecasts(spark):
    frame = sales(spark, [(1, "k", D(2024, 5, 1), "web", 1, 5)])
    out = forecast.demand_forecast(frame, frame.agg(F.max("order_date")).scalar()).collect()
    assert [r.forecast for r in out] == pytest.approx([0.0] * 12 + [5.0] * 3)


def test_restatement_by_hand(spark):
    def at(month, day, hour=0):
        return dt.datetime(2024, month, day, hour)

    headers = [
        (1, D(2024, 1, 10), 1, "delivered", at(1, 10)),                                             # always there
        (2, D(2024, 1, 20), 1, "pending", at(1, 20)), (2, D(2024, 1, 20), 1, "delivered", at(2, 1)),  # the close is too early
        (3, D(2024, 1, 21), 1, "delivered", at(1, 31, 23)), (3, D(2024, 1, 21), 1, "cancelled", at(3, 1)),
        (4, D(2024, 1, 31), 1, "delivered", at(1, 31)), (4, D(2024, 2, 2), 1, "delivered", at(2, 5)),  # moved to February
        (5, D(2024, 2, 3), 1, "delivered", at(2, 3)), (5, D(2024, 2, 3), 1, "delivered", at(2, 3)),    # loaded twice
        (6, D(2024, 3, 3), 1, "delivered", at(4, 9)),                                               # a month that closed empty
    ]
    star = make_star(spark, headers, [(o, 1, 1, 1, 10 ** o, "0", "0") for o in range(1, 7)])
    rows = restatement.month_close_restatement(star.order_headers, star.lines, star.shops, star.products, star.sales_reps).collect()
    assert [tuple(r) for r in rows] == [
        ("2024-01", 11010, 110, -10900, Decimal("-99.0"), 1, 2),
        ("2024-02", 110000, 110000, 0, 0, 0, 0),
        ("2024-03", 0, 1000000, 1000000, None, 1, 0)]


def test_current_revenue_is_that_of_the_monthly_view(spark, sf001):
    now = {r.year_month: r.current_revenue for r in reports.month_close_restatement(spark, sf001).collect()}
    assert {r.year_month: r.net for r in reports.kpi_monthly_view(spark, sf001).collect()} == {m: v for m, v in now.items() if v}


def test_survival_by_hand(spark):
    # Lifetimes 0, 10, 10, 10 and 20 days; those of one shop with 10 days and of the last one are still open.
    last = D(2024, 12, 31)
    rows = [(1, "k", D(2024, 1, 1)), (2, "k", D(2024, 1, 1)), (2, "k", D(2024, 1, 11)), (3, "k", D(2024, 2, 1)), (3, "k", D(2024, 2, 11)),
            (4, "k", last - dt.timedelta(days=10)), (4, "k", last), (5, "k", last - dt.timedelta(days=95)),
            (5, "k", last - dt.timedelta(days=75)), (6, "open", last)]
    frame = sales(spark, [(s, c, day, "web", 1, 1) for s, c, day in rows])
    got = [tuple(r) for r in survival.churn_survival(frame, frame.agg(F.max("order_date")).scalar()).collect()]
    assert got == [("k", 0, 5, 1, pytest.approx(4 / 5)), ("k", 10, 4, 2, pytest.approx(4 / 5 * 1 / 2))]


def shop(shop_id, name, town="Town"):
    return (shop_id, name, "kiosk", "N", town, D(2020, 1, 1), Decimal(1))


def test_shops_merge_by_name_and_town(spark, tmp_path):
    names = [("Café Río", "Vera"), ("CAFE  RIO ", "véra"), ("cafe rio", "Other"), ("Straße", "A"), ("STRASSE", "a"),
             (" ", "A"), ("", "A"), ("Alone", "A")]
    shops = [shop(i, n, t) for i, (n, t) in enumerate(names, 1)]
    star = make_star(spark, [(1, D(2024, 1, 1), 2, "delivered"), (2, D(2024, 1, 1), 99, "pending")], [(1, 1, 1, 1, 1, 0, 0)], shops=shops)
    masters = identity.shop_masters(star.shops)
    assert [(r.master_id, r.needs_review) for r in masters.orderBy("shop_id").collect()] == [
        (1, True), (1, True), (3, True), (4, False), (4, False), (6, False), (7, False), (8, False)]
    moved = identity.orders_of_masters(star.orders, masters)
    assert {r.order_id: r.shop_id for r in moved.collect()} == {1: 1, 2: 99}
    jobs.check_orders_kept(star.order_headers, moved)
    with pytest.raises(ValueError, match="1 orders"):
        jobs.check_orders_kept(star.order_headers, moved.where("order_id = 1"))


def test_spelling_changes_no_merge(spark, data_root):
    shops = Star.read(spark, f"{data_root}/sf0.1").shops
    respelled = shops.withColumns({"legal_name": F.concat(F.lit(" "), F.regexp_replace(F.upper("legal_name"), " ", "   ")),
                                   "town": F.lower("town")})
    plain = F.udf(lambda s: "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)))
    expected = identity.shop_masters(shops).collect()
    for other in (respelled, shops.withColumn("legal_name", plain("legal_name"))):
        assert sorted(identity.shop_masters(other).collect()) == sorted(expected)
    assert sum(r.shop_id != r.master_id for r in expected) > 0


def test_rolling_buyers_are_within_five_percent(spark, sf001):
    exact = duck(sf001).execute("""
        WITH h AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
        s AS (SELECT DISTINCT order_date AS day, order_channel AS c, shop_id FROM h JOIN order_lines USING (order_id)
              JOIN shops USING (shop_id) JOIN products USING (product_id) JOIN sales_reps USING (rep_id) WHERE status = 'delivered')
        SELECT day, c, shop_id FROM s""").fetchall()
    by_day = defaultdict(set)
    for day, channel, shop_id in exact:
        by_day[day].add((channel, shop_id))
    first, last = min(by_day), max(by_day)
    got = {(r.day, r.order_channel): r for r in reports.distinct_sketch_store(spark, sf001).collect()}
    seen = 0
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(days=n)
        window = set().union(*(by_day.get(day - dt.timedelta(days=k), set()) for k in range(90)))
        for channel in {c for c, _ in window}:
            row = got[day, channel]
            seen += 1
            assert row.channel_buyers_est == pytest.approx(len({s for c, s in window if c == channel}), rel=0.05)
            assert row.buyers_est == pytest.approx(len({s for _, s in window}), rel=0.05)
    assert seen == len(got)


def test_buyers_of_any_period_come_from_the_store(spark, tmp_path):
    frame = sales(spark, [(s, "k", D(2024, 1, 1 + s % 20), "web" if s % 2 else "counter", 1, 1) for s in range(400)] * 2)
    sketches.store_buyers(frame, str(tmp_path / "store"))

    def buyers(*args):
        return sketches.buyers_between(spark, str(tmp_path / "store"), *args).first().buyers_est

    assert buyers("2024-01-01", "2024-01-31") == pytest.approx(400, rel=0.05)
    assert buyers("2024-01-02", "2024-01-02") == pytest.approx(20, rel=0.05)
    assert buyers("2024-01-01", "2024-01-31", ["web"]) == pytest.approx(200, rel=0.05)
    assert buyers("2025-01-01", "2025-01-31") == 0
