"""One report per analysis: ``name(spark, data_dir) -> DataFrame``.

Each report reads the raw extracts of ``data_dir`` through :class:`Star`
and applies one operator with its default parameters.  They are the entry
points a scheduler or notebook calls; the operators stay reusable on any
DataFrames with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import (alerts, approx, basket, cohorts, forecast, history, kpis, pareto, patterns,
                                 product_signals, profile, quality, ranking, restatement, rfm, sketches, suggestions, survival,
                                 transforms, trends)
from shelfmark.operators.ordering import global_positions
from shelfmark.plans import jobs as _jobs
from shelfmark.session import run_dir as _run_dir
from shelfmark.sources.star import Star, sales_view as _sales_view
from shelfmark.streaming.order_store import run_order_stream
from shelfmark.streaming.shop_timers import run_shop_timers


def _star(spark: SparkSession, data_dir: str) -> Star:
    return Star.read(spark, data_dir)


# ---- model ---------------------------------------------------------------
def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines with gross, net and margin rounded to cents."""
    return _star(spark, data_dir).lines.select(
        "order_id", "line", "product_id", "quantity", "unit_price", "discount_pct", "unit_cost",
        "gross", "net", "margin")


def sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with order, shop, product, rep and calendar attributes."""
    return _sales_view(_star(spark, data_dir))


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day from the first to the last order date, with parts, names and flags."""
    s = _star(spark, data_dir)
    return transforms.build_calendar(s.order_headers, s.holidays)


# ---- quality ---------------------------------------------------------------
def dataset_overview(spark, data_dir):
    """Shops, products, distinct orders, distinct lines and the order-date span."""
    return quality.dataset_overview(_star(spark, data_dir))


def status_breakdown(spark, data_dir):
    """Current orders by status and the share that cannot be billed."""
    return quality.status_breakdown(_star(spark, data_dir).orders)


def revenue_overstatement(spark, data_dir):
    """Revenue with and without the delivered filter, and the error of forgetting it."""
    return quality.revenue_overstatement(_star(spark, data_dir).sales)


def zone_completeness(spark, data_dir):
    """Rows, filled, missing and % missing of one column (only NULL is missing)."""
    return quality.completeness(_star(spark, data_dir).shops, "zone")


def zero_price_lines(spark, data_dir):
    """Lines priced 0, their share of all distinct lines and the orders they touch."""
    return quality.zero_price_lines(_star(spark, data_dir).lines)


def negative_margin_causes(spark, data_dir):
    """Money-losing lines by cause (zero price or discount below cost) and margin lost."""
    return quality.negative_margin_causes(_star(spark, data_dir).lines)


def duplicate_shop_names(spark, data_dir):
    """Shop names held by several ids, with ids and towns; largest groups first."""
    return quality.duplicate_shop_names(_star(spark, data_dir).shops)


def duplicate_name_ids(spark, data_dir):
    """The most repeated shop names with how often they occur and their ids."""
    return quality.duplicate_name_ids(_star(spark, data_dir).shops)


def orphan_records(spark, data_dir):
    """Broken links, zeros kept: orders without shop, lines without product, orders without lines."""
    return quality.orphan_records(_star(spark, data_dir))


def inactive_weekdays(spark, data_dir):
    """Days without any order row, counted per weekday; weekdays with none are absent."""
    return quality.inactive_weekdays(_star(spark, data_dir).order_headers)


def constraint_violations(spark, data_dir):
    """Rows breaking each declared key, value-list and foreign-key rule; ten rows, zeros kept."""
    return quality.constraint_violations(_star(spark, data_dir))


def quarantine_invalid_rows(spark, data_dir):
    """Write quarantined and clean rows under the shared folder; return the quarantine."""
    return _jobs.quarantine_invalid_rows(spark, data_dir, _run_dir(spark, "quarantine"))


# ---- time KPIs and BI views --------------------------------------------------
def monthly_dashboard(spark, data_dir):
    """Orders, buyers, revenue, ticket, margin %, MoM, YoY, 3-row moving average, running total."""
    return kpis.monthly_dashboard(_star(spark, data_dir).delivered_sales)


def real_vs_nominal_growth(spark, data_dir):
    """Year-on-year growth of revenue against units: real growth or price only."""
    return kpis.real_vs_nominal_growth(_star(spark, data_dir).delivered_sales)


def seasonality_index(spark, data_dir):
    """Revenue per calendar month pooled over years, its share and an index (100 = mean month)."""
    return kpis.seasonality_index(_star(spark, data_dir).delivered_sales)


def weekday_profile(spark, data_dir):
    """Orders, revenue and share of orders per weekday (0 = Sunday)."""
    return kpis.weekday_profile(_star(spark, data_dir).delivered_sales)


def rep_performance(spark, data_dir):
    """Reps ranked by revenue and by margin ratio, with active shops, orders and ticket."""
    return kpis.rep_performance(_star(spark, data_dir).delivered_sales)


def kpi_monthly_view(spark, data_dir):
    """BI monthly view: orders, buyers, units, gross, net, discounts, margin, margin %, ticket."""
    return kpis.kpi_monthly_view(_star(spark, data_dir).delivered_sales)


def zone_monthly_kpis(spark, data_dir):
    """Monthly delivered KPIs per shop zone, to compare sales areas over time."""
    return kpis.zone_monthly_kpis(_star(spark, data_dir).delivered_sales)


def orders_in_period(spark, data_dir, start="2025-06-01", end="2025-07-01"):
    """Current orders with start <= order_date < end, any status."""
    return kpis.orders_in_period(_star(spark, data_dir).orders, start, end)


def order_channel_counts(spark, data_dir, channel="web"):
    """Orders and distinct shops of one order channel (exact match), any status."""
    return kpis.order_channel_counts(_star(spark, data_dir).orders, channel)


def category_revenue(spark, data_dir):
    """Revenue per category over every distinct line, any status, headers not required."""
    s = _star(spark, data_dir)
    return kpis.category_revenue(s.lines, s.products)


def customer_revenue(spark, data_dir):
    """Delivered revenue and distinct orders per shop, computed live from sales rows."""
    return kpis.customer_revenue(_star(spark, data_dir).delivered_sales)


# ---- rankings ------------------------------------------------------------------
def top_products(spark, data_dir):
    """Top products by revenue with units, margin, margin % and share of all revenue."""
    return ranking.top_products(_star(spark, data_dir).delivered_sales)


def top_products_per_category(spark, data_dir):
    """Best products of each category by revenue, with their share of the category."""
    return ranking.top_products_per_category(_star(spark, data_dir).delivered_sales)


def top_units_per_category(spark, data_dir):
    """The products with most units in each category."""
    return ranking.top_units_per_category(_star(spark, data_dir).delivered_sales)


def product_reach_ranks(spark, data_dir):
    """Products by distinct buying shops: row number, rank and dense rank; one page."""
    return ranking.product_reach_ranks(_star(spark, data_dir).delivered_sales)


def high_volume_low_margin(spark, data_dir):
    """Top-revenue-quartile products whose margin % is below the company's, with the upside."""
    return ranking.high_volume_low_margin(_star(spark, data_dir).delivered_sales)


def category_channel_pivot(spark, data_dir):
    """Revenue by category and shop channel; the total counts every channel."""
    return ranking.category_channel_pivot(_star(spark, data_dir).delivered_sales)


def category_quarter_pivot(spark, data_dir):
    """Revenue by category and calendar quarter, years pooled."""
    return ranking.category_quarter_pivot(_star(spark, data_dir).delivered_sales)


# ---- Pareto / ABC ----------------------------------------------------------------
def abc_customers(spark, data_dir):
    """The first n rows of the shop Pareto list by margin."""
    return pareto.abc_customers(_star(spark, data_dir).delivered_sales)


def abc_customer_summary(spark, data_dir):
    """Shops, revenue, margin and shares per ABC class of shops by margin."""
    return pareto.abc_customer_summary(_star(spark, data_dir).delivered_sales)


def abc_product_summary(spark, data_dir):
    """SKUs, revenue and units per ABC class of products by revenue."""
    s = _star(spark, data_dir)
    return pareto.abc_product_summary(s.delivered_sales, s.products)


def pareto_thresholds(spark, data_dir):
    """How many top shops by margin it takes to reach each target share of margin."""
    return pareto.pareto_thresholds(_star(spark, data_dir).delivered_sales)


# ---- RFM -----------------------------------------------------------------------------
def _rfm(star: Star) -> DataFrame:
    return rfm.rfm_scores(star.delivered_sales, star.as_of())


def rfm_scores(spark, data_dir):
    """Every buying shop with r, f, m quintiles, code and segment."""
    return _rfm(_star(spark, data_dir))


def rfm_segment_summary(spark, data_dir):
    """Per segment: shops and share, mean recency and orders, margin and share, action."""
    return rfm.rfm_segment_summary(_rfm(_star(spark, data_dir)))


def rfm_at_risk(spark, data_dir):
    """At-risk shops with the most historic margin and the monthly margin at stake."""
    return rfm.rfm_at_risk(_rfm(_star(spark, data_dir)))


def rfm_matrix(spark, data_dir):
    """Shops by recency score (rows) and frequency score (columns)."""
    return rfm.rfm_matrix(_rfm(_star(spark, data_dir)))


def rfm_by_channel(spark, data_dir):
    """Per shop channel: shops, champions, at-risk, dormant, mean margin, % at risk."""
    return rfm.rfm_by_channel(_rfm(_star(spark, data_dir)))


def rep_portfolio_review(spark, data_dir):
    """Per owner rep and segment: shops and the margin they carry."""
    s = _star(spark, data_dir)
    return rfm.rep_portfolio_review(_rfm(s), s.orders, s.sales_reps)


def customer_scorecard(spark, data_dir):
    """RFM segment, ABC class and activity of every buying shop, for account reviews.

    The ABC class is computed from the scored shops' delivered margin (the
    RFM monetary value), so the sales rows are aggregated per shop once.
    """
    s = _star(spark, data_dir)
    scores = _rfm(s)
    g = global_positions(scores.select("shop_id", "monetary"), [("monetary", False), ("shop_id", True)],
                                cumulate="monetary")
    classes = g.select("shop_id", pareto.abc_class(F.col("_cum"), F.col("_total")).alias("abc_class"))
    cats = (s.delivered_sales.select("shop_id", "category").distinct()
            .groupBy("shop_id").agg(F.count(F.lit(1)).alias("categories")))
    out = scores.join(classes, "shop_id").join(cats, "shop_id")
    return out.select("shop_id", "legal_name", "channel", "segment", "code", "abc_class",
                      F.col("orders").cast("bigint").alias("orders"), "revenue",
                      F.col("monetary").alias("margin"), F.col("recency_days").alias("idle_days"),
                      F.col("categories").cast("bigint").alias("categories")).orderBy("shop_id")


# ---- cohorts ---------------------------------------------------------------------------
def cohort_counts(spark, data_dir):
    """Shops of each cohort active in exactly month k after it."""
    return cohorts.cohort_counts(_star(spark, data_dir).delivered_orders)


def cohort_retention(spark, data_dir):
    """Retention % of each cohort; months not yet observable are NULL (month 1 never is)."""
    s = _star(spark, data_dir)
    return cohorts.cohort_retention(s.delivered_orders, s.as_of())


def customer_flow(spark, data_dir):
    """Per month: active shops split into new, retained and reactivated, and those leaving."""
    return cohorts.customer_flow(_star(spark, data_dir).delivered_orders)


def cohort_lifetime_value(spark, data_dir):
    """Per cohort: shops, mean orders, mean revenue, mean margin and total margin."""
    s = _star(spark, data_dir)
    return cohorts.cohort_lifetime_value(s.delivered_orders, s.delivered_sales)


# ---- profile --------------------------------------------------------------------------------
def _profile(star: Star) -> DataFrame:
    return profile.customer_profile(star.delivered_sales, star.products, star.as_of())


def customer_profile(spark, data_dir):
    """Purchase dates, idleness, variety, money, discount, ticket and rhythm per buying shop."""
    return _profile(_star(spark, data_dir)).orderBy("shop_id")


def top_customer_profiles(spark, data_dir):
    """The profiled shops with the highest margin."""
    return profile.top_customer_profiles(_profile(_star(spark, data_dir)))


def profile_alerts(spark, data_dir):
    """One row per profiled shop and alert rule it triggers, from one scan of the profile."""
    return profile.profile_alerts(_profile(_star(spark, data_dir)))


def alert_summary(spark, data_dir):
    """Cases and total (already rounded) monthly impact per alert type and severity."""
    return profile.alert_summary(profile.profile_alerts(_profile(_star(spark, data_dir))))


# ---- alerts ---------------------------------------------------------------------------------
def dormant_customers(spark, data_dir):
    """Shops idle far longer than their own usual gap, with owner rep and margin at risk."""
    s = _star(spark, data_dir)
    return alerts.dormant_customers(s.delivered_orders, s.orders, s.delivered_sales, s.sales_reps,
                                    s.as_of())


def spend_drop(spark, data_dir):
    """Shops still buying whose recent revenue fell below ``ratio`` of their base."""
    s = _star(spark, data_dir)
    return alerts.spend_drop(s.delivered_sales, s.as_of())


def category_whitespace(spark, data_dir):
    """Categories recently active shops never bought, valued at their channel's typical spend."""
    s = _star(spark, data_dir)
    return alerts.category_whitespace(s.delivered_sales, s.latest_order_date())


def declining_products(spark, data_dir):
    """Products whose units fell in each of the last three month rows up to the latest month."""
    return alerts.declining_products(_star(spark, data_dir).delivered_sales)


def alert_board(spark, data_dir):
    """Dormant shops, loss-making products and excess discounts on one board by monthly impact."""
    s = _star(spark, data_dir)
    return alerts.alert_board(s.delivered_sales, s.lines, s.delivered_orders, s.shops, s.products,
                              s.as_of())


def churn_watchlist(spark, data_dir):
    """Every buying shop with any churn sign: idle beyond rhythm, spend drop or at-risk segment."""
    s = _star(spark, data_dir)
    return alerts.churn_watchlist(s.delivered_orders, s.delivered_sales, _rfm(s), s.as_of())


# ---- market basket --------------------------------------------------------------------------
def product_pairs(spark, data_dir, min_count=25):
    """Product pairs with support, confidence both ways and lift; top n by lift."""
    s = _star(spark, data_dir)
    return basket.product_pairs(s.lines, s.delivered_orders, s.products, min_count)


def category_affinity(spark, data_dir):
    """Category pairs in the same delivered orders, with support and lift; top n by lift."""
    s = _star(spark, data_dir)
    return basket.category_affinity(s.lines, s.delivered_orders, s.products)


def next_best_product(spark, data_dir, min_count=20):
    """For each shop, the unowned product its owned products most often accompany; top n shops."""
    s = _star(spark, data_dir)
    return basket.next_best_product(s.lines, s.delivered_orders, s.shops, s.products, min_count)


# ---- general patterns --------------------------------------------------------------------------
def second_highest_revenue(spark, data_dir):
    """Every shop whose revenue has dense rank ``n`` from the top (ties all kept)."""
    return patterns.nth_highest(_star(spark, data_dir).delivered_sales, 2)


def never_purchased(spark, data_dir):
    """Shops with no delivered current order."""
    s = _star(spark, data_dir)
    return patterns.never_purchased(s.shops, s.delivered_orders)


def monthly_revenue_change(spark, data_dir):
    """Monthly revenue with difference and % change against the previous month row."""
    return patterns.monthly_revenue_change(_star(spark, data_dir).delivered_sales)


def daily_running_total(spark, data_dir, year=2025):
    """Daily revenue of one calendar year with its running total."""
    return patterns.daily_running_total(_star(spark, data_dir).delivered_sales, year)


def ticket_percentiles(spark, data_dir):
    """Per shop channel: delivered orders and the exact median and p90 ticket."""
    return patterns.ticket_percentiles(_star(spark, data_dir).delivered_sales)


def longest_sales_streaks(spark, data_dir):
    """Longest runs of consecutive days with a delivered order (gaps and islands)."""
    return patterns.longest_streaks(_star(spark, data_dir).delivered_orders)


def channel_share_of_town(spark, data_dir):
    """Each shop channel's share of its town's revenue."""
    return patterns.channel_share_of_town(_star(spark, data_dir).delivered_sales)


def first_order_per_shop(spark, data_dir):
    """Each buying shop's first order (earliest date, then lowest id) and its value."""
    return patterns.first_order_per_shop(_star(spark, data_dir).delivered_sales)


def above_channel_average(spark, data_dir):
    """Shops whose revenue beats their channel's mean, by how much; top n."""
    return patterns.above_channel_average(_star(spark, data_dir).delivered_sales)


# ---- transforms --------------------------------------------------------------------------------
def hash_uniform(spark, data_dir):
    """A repeatable value u in [0, 1) per row from CRC-32 of the key text plus a salt."""
    return transforms.hash_uniform(_star(spark, data_dir).shops).orderBy("shop_id")


def weighted_assign(spark, data_dir):
    """A weighted label from cumulative thresholds and a skewed bucket 1 + floor(u^k x n)."""
    return transforms.weighted_assign(_star(spark, data_dir).shops).orderBy("shop_id")


def hash_sample(spark, data_dir):
    """Exactly n rows with the smallest CRC-32 of key + salt (ties by key); all if fewer."""
    return transforms.hash_sample(_star(spark, data_dir).shops)


def expand_units(spark, data_dir):
    """One numbered row per unit of each distinct line; lines with quantity < 1 give none."""
    return transforms.expand_units(_star(spark, data_dir).lines)


def roll_closed_days(spark, data_dir):
    """Move orders dated on a Sunday to the following Monday."""
    return transforms.roll_closed_days(_star(spark, data_dir).orders)


def index_prices(spark, data_dir):
    """Monthly list price compounded at ``rate`` per whole month since the first order month."""
    s = _star(spark, data_dir)
    return transforms.index_prices(s.products, s.order_headers)


def number_lines(spark, data_dir):
    """Distinct lines renumbered 1..n within each order by product_id, then original line."""
    return transforms.number_lines(_star(spark, data_dir).order_lines)


# ---- approximate ---------------------------------------------------------------------------------
def approx_monthly_buyers(spark, data_dir):
    """Estimated distinct buying shops and orders per month."""
    return approx.approx_monthly_buyers(_star(spark, data_dir).delivered_sales)


def approx_product_reach(spark, data_dir):
    """Estimated distinct buying shops per product."""
    return approx.approx_product_reach(_star(spark, data_dir).delivered_sales)


def approx_ticket_percentiles(spark, data_dir):
    """Per shop channel: exact order count, approximate median and p90 ticket."""
    return approx.approx_ticket_percentiles(_star(spark, data_dir).delivered_sales)


# ---- jobs that write ------------------------------------------------------------------------------
# Each run writes under a new folder in the cluster's shared folder
# (``spark.checkpoint.dir``) and returns what it wrote, read back.


def load_star(spark, data_dir):
    """Write the clean star: dimensions as given, current orders, distinct measured lines."""
    return _jobs.load_star(spark, data_dir, _run_dir(spark, "load_star"))


def write_order_layout(spark, data_dir):
    """Store current orders partitioned by order month, sorted by status, date and shop."""
    return _jobs.write_order_layout(spark, data_dir, _run_dir(spark, "order_layout"))


def refresh_customer_profile(spark, data_dir):
    """Rebuild the stored profile in full as a new committed version and return it read back."""
    return _jobs.refresh_customer_profile(spark, data_dir, _run_dir(spark, "customer_profile"))


def nightly_refresh(spark, data_dir):
    """Rebuild the profile snapshot, derive alerts and summary from it, commit all three together."""
    return _jobs.nightly_refresh(spark, data_dir, _run_dir(spark, "nightly_refresh"))


def analytics_mart_build(spark, data_dir):
    """Build the whole mart in one run: clean star, then KPIs, rankings, ABC, RFM, cohorts,"""
    return _jobs.analytics_mart_build(spark, data_dir, _run_dir(spark, "analytics_mart"))


def quality_audit_report(spark, data_dir):
    """The whole data audit as one report: one row per audit result row."""
    return _jobs.quality_audit_report(spark, data_dir)


def table_footprint(spark, data_dir):
    """Stored rows and megabytes of each input table, largest first."""
    return _jobs.table_footprint(spark, data_dir)


def category_price_drift(spark, data_dir):
    """Change of each category's average unit price, price rises apart from mix."""
    return trends.category_price_drift(_star(spark, data_dir).delivered_sales)


def shop_channel_migration(spark, data_dir):
    """Shops that moved spend between order channels from one year to the next."""
    s = _star(spark, data_dir)
    return trends.shop_channel_migration(s.delivered_sales, s.as_of())


def holiday_effect(spark, data_dir):
    """Revenue next to holidays against the same weekday in normal weeks."""
    s = _star(spark, data_dir)
    return trends.holiday_effect(s.delivered_sales, s.holidays)


def rep_zone_coverage(spark, data_dir):
    """Shops and revenue served across zone borders, per rep zone."""
    s = _star(spark, data_dir)
    return trends.rep_zone_coverage(s.delivered_sales, s.sales_reps)


def sql_views(spark, data_dir):
    """Register the views sales, rfm_scores, kpi_monthly_view and profile_alerts; list what each holds."""
    views = {"sales": sales_view, "rfm_scores": rfm_scores, "kpi_monthly_view": kpi_monthly_view,
             "profile_alerts": profile_alerts}
    listed = None
    for name, report in views.items():
        report(spark, data_dir).createOrReplaceTempView(name)
        view = spark.table(name)
        row = view.agg(F.lit(name).alias("view"), F.count(F.lit(1)).alias("rows"),
                       F.lit(",".join(view.columns)).alias("column_names"))
        listed = row if listed is None else listed.unionByName(row)
    return listed


def demand_forecast(spark, data_dir):
    """Units of every product for the next three months, with a year's backtest."""
    s = _star(spark, data_dir)
    return forecast.demand_forecast(s.delivered_sales, s.as_of())


def month_close_restatement(spark, data_dir):
    """Delivered revenue per month at its close and today, with the orders that came or went."""
    s = _star(spark, data_dir)
    return restatement.month_close_restatement(s.order_headers, s.lines, s.shops, s.products, s.sales_reps)


def merge_duplicate_shops(spark, data_dir):
    """Every shop with the id its business goes by; orders are stored under that id."""
    return _jobs.merge_duplicate_shops(spark, data_dir, _run_dir(spark, "merge_duplicate_shops"))


def churn_survival(spark, data_dir):
    """Share of each channel's shops still buying after any length of time."""
    s = _star(spark, data_dir)
    return survival.churn_survival(s.delivered_sales, s.as_of())


def distinct_sketch_store(spark, data_dir):
    """Distinct buyers of the last 90 days, per day and channel, from stored daily sketches."""
    path = f"{_run_dir(spark, 'buyer_sketches')}/buyers"
    sketches.store_buyers(_star(spark, data_dir).delivered_sales, path)
    return sketches.rolling_buyers(spark, path)


def basket_itemsets(spark, data_dir, min_count=25):
    """Sets of three or more products often bought in the same delivered order."""
    s = _star(spark, data_dir)
    return basket.basket_itemsets(s.lines, s.delivered_orders, s.products, min_count)


def suggested_order(spark, data_dir):
    """Each shop's next order, product by product, and a backtest of it 30 days back."""
    s = _star(spark, data_dir)
    return suggestions.suggested_order(s.delivered_sales, s.as_of())


def sales_change_points(spark, data_dir):
    """The months in which a product's sales moved to a lasting new level."""
    return product_signals.sales_change_points(_star(spark, data_dir).delivered_sales)


def price_elasticity(spark, data_dir):
    """Per product, how strongly its sales react to its price."""
    return product_signals.price_elasticity(_star(spark, data_dir).delivered_sales)


HEADERS_FILE = "order_headers.parquet"


def monthly_kpi_stream(spark, data_dir):
    """Stream the header versions of ``data_dir`` and return the maintained monthly board."""
    store = run_order_stream(spark, data_dir, _run_dir(spark, "monthly_kpi_stream"), _star(spark, data_dir), HEADERS_FILE)
    return store.read("kpis").orderBy("year_month")


def monthly_line_store(spark, data_dir):
    """Stream the header versions of ``data_dir`` and return the order lines kept by month."""
    store = run_order_stream(spark, data_dir, _run_dir(spark, "monthly_line_store"), _star(spark, data_dir), HEADERS_FILE)
    return store.read("lines")


def daily_status_stream(spark, data_dir):
    """Stream the header versions of ``data_dir`` and return the per-day status board."""
    store = run_order_stream(spark, data_dir, _run_dir(spark, "daily_status_stream"), pattern=HEADERS_FILE)
    return store.read("days").orderBy("order_date")


def order_upsert(spark, data_dir):
    """Stream the header versions of ``data_dir`` into the current-orders table."""
    store = run_order_stream(spark, data_dir, _run_dir(spark, "order_upsert"), pattern=HEADERS_FILE)
    return store.read("orders").orderBy("order_id")


def order_history(spark, data_dir):
    """Stream the header versions of ``data_dir`` into a store and return every order's past values."""
    store = run_order_stream(spark, data_dir, _run_dir(spark, "order_history"), pattern=HEADERS_FILE, history=True)
    return history.order_history(store.read("versions"))


def dormant_shop_timers(spark, data_dir):
    """Stream the header versions of ``data_dir`` and return the alerts raised when shops fell silent."""
    return run_shop_timers(spark, data_dir, _run_dir(spark, "dormant_shop_timers"), HEADERS_FILE).read("alerts")
