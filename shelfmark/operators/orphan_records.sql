WITH lines AS (
    SELECT DISTINCT order_id, line, product_id, quantity, unit_price, discount_pct, unit_cost
    FROM order_lines
),
measured AS (
    SELECT *,
        CAST(round(quantity * unit_price, 2) AS DECIMAL(14,2)) AS gross,
        CAST(round(quantity * unit_price * (1 - discount_pct), 2) AS DECIMAL(14,2)) AS net,
        CAST(round(quantity * (unit_price * (1 - discount_pct) - unit_cost), 2) AS DECIMAL(14,2)) AS margin
    FROM lines
),
cur AS (
    SELECT order_id, order_date, shop_id, rep_id, order_channel, status, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
          FROM order_headers) t
    WHERE rn = 1
)
SELECT 'orders_without_shop' AS "check", (SELECT count(*) FROM cur c WHERE NOT EXISTS
        (SELECT 1 FROM shops s WHERE s.shop_id = c.shop_id)) AS records
UNION ALL
SELECT 'lines_without_product', (SELECT count(*) FROM lines l WHERE NOT EXISTS
        (SELECT 1 FROM products p WHERE p.product_id = l.product_id))
UNION ALL
SELECT 'orders_without_lines', (SELECT count(*) FROM cur c WHERE NOT EXISTS
        (SELECT 1 FROM order_lines l WHERE l.order_id = c.order_id))
