"""Change points, elasticities and itemsets against brute force and direct fits."""

import datetime as dt
import itertools
import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from shelfmark.operators import product_signals

SALE = "product_id long, order_date date, quantity int, net decimal(14,2)"


def changes_by_search(series):
    """The cheapest split among all splits into runs of three or more."""
    n = len(series)
    noise = np.mean(np.diff(series) ** 2) / 2
    options = []
    for k in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), k):
            borders = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(borders, borders[1:])):
                cost = sum(np.var(series[a:b]) * (b - a) for a, b in zip(borders, borders[1:])) + 3 * math.log(n) * noise * k
                options.append((round(cost, 14), k, cuts))
    return list(min(options)[2])


def test_levels_equal_a_search_over_all_splits():
    rng = random.Random(2)
    found = 0
    for _ in range(80):
        series = [rng.choice([0.1, 0.5]) + rng.random() * rng.choice([0.01, 0.3]) for _ in range(6)]
        series = sorted(series)[:3] * 2 + series + [rng.random() * 0.1 for _ in range(rng.randrange(4))]
        assert product_signals.level_changes(series) == changes_by_search(series)
        found += len(product_signals.level_changes(series))
    assert found > 20
    assert product_signals.level_changes([0.3] * 36) == [] == product_signals.level_changes([])


def month(i):
    return dt.date(2023 + i // 12, i % 12 + 1, 5)


def test_a_planted_shift_is_found_whatever_the_season(spark):
    wiggle = [1, -1, 2, 0, -2, 1]
    rows = [(p, month(i), (i % 5 + 1) * (u + wiggle[i % 6]), Decimal(1)) for i in range(24)
            for p, u in ((1, 100 if i < 10 else 300), (2, 500), (3, 400 if i < 10 else 200))]
    got = product_signals.sales_change_points(spark.createDataFrame(rows, SALE)).collect()
    assert [(r.product_id, r.year_month) for r in got] == [(1, "2023-11"), (3, "2023-11")]
    assert (got[0].share_before, got[0].share_after) == (pytest.approx(0.1, rel=0.01), pytest.approx(0.3, rel=0.01))


def test_elasticity_equals_a_direct_fit(spark):
    rng = random.Random(1)
    rows = [(p, month(i), rng.randrange(5, 90), Decimal(rng.randrange(100, 900))) for p in (1, 2) for i in range(12)]
    rows += [(3, month(0), 5, Decimal(10)), (3, month(1), 5, Decimal(11)), (1, month(2), 7, Decimal(0))]
    got = {r.product_id: r for r in product_signals.price_elasticity(spark.createDataFrame(rows, SALE)).collect()}
    rows = [r for r in rows if r[3] > 0]
    totals = Counter()
    for _, day, units, _ in rows:
        totals[day] += units
    for p in (1, 2):
        own = [(i, u, float(net)) for i in range(12) for q, day, u, net in rows if q == p and day == month(i)]
        x = np.array([math.log(net / u / 1.012 ** i) for i, u, net in own])
        y = np.array([math.log(u / totals[month(i)]) for i, u, _ in own])
        (slope, _), cov = np.polyfit(x, y, 1, cov=True)
        assert (got[p].months, got[p].elasticity, got[p].std_error) == (12, pytest.approx(slope), pytest.approx(math.sqrt(cov[0, 0])))
    assert (got[3].months, got[3].elasticity, got[3].std_error) == (2, None, None)
