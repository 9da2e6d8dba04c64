"""Build a Star from small in-memory rows, for boundary fixtures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfmark.sources import schemas
from shelfmark.sources.star import Star

D = dt.date


def make_star(spark, headers, lines, shops=None, products=None, reps=None, holidays=()):
    """headers: (order_id, order_date, shop_id, status[, loaded_at]); lines: (order_id, line,
    product_id, quantity, unit_price, discount, unit_cost)."""
    shops = shops or [(s, f"Shop {s}", "kiosk", "North", "Town", D(2020, 1, 1), Decimal("1000.00"))
                      for s in sorted({h[2] for h in headers})]
    products = products or [(p, f"Product {p}", "pantry", "rice", "Brand", 12, Decimal("1.00"), Decimal("2.00"))
                            for p in sorted({ln[2] for ln in lines} | {1})]
    reps = reps or [(1, "Rep, One", "North", D(2010, 1, 1))]
    h_rows = []
    for h in headers:
        loaded = h[4] if len(h) > 4 else dt.datetime.combine(h[1], dt.time(20, 0))
        h_rows.append((h[0], h[1], h[2], 1, "web", h[3], loaded))
    l_rows = [(o, ln, p, q, Decimal(str(pr)), Decimal(str(d)), Decimal(str(c))) for o, ln, p, q, pr, d, c in lines]
    return Star(
        spark,
        spark.createDataFrame(reps, schemas.SALES_REPS),
        spark.createDataFrame(shops, schemas.SHOPS),
        spark.createDataFrame(products, schemas.PRODUCTS),
        spark.createDataFrame(list(holidays), schemas.HOLIDAYS),
        spark.createDataFrame(h_rows, schemas.ORDER_HEADERS),
        spark.createDataFrame(l_rows, schemas.ORDER_LINES),
    )
