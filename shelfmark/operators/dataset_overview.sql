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
)
SELECT (SELECT count(*) FROM shops) AS shops, (SELECT count(*) FROM products) AS products,
       (SELECT count(DISTINCT order_id) FROM order_headers) AS orders, (SELECT count(*) FROM lines) AS lines,
       (SELECT min(order_date) FROM order_headers) AS first_order,
       (SELECT max(order_date) FROM order_headers) AS last_order
