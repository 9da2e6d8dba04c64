"""Laws that hold on any data: partitions of buyers, flow balance, live = stored."""
from shelfmark.operators import cohorts
from shelfmark.sources.star import Star


def test_flow_balances(spark, sf0001):
    star = Star.read(spark, sf0001)
    for r in cohorts.customer_flow(star.delivered_orders).collect():
        assert r.active == r.new + (r.retained or 0) + r.reactivated
