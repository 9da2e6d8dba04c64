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
SELECT count(*) FILTER (WHERE unit_price = 0) AS zero_price_lines,
       CAST(round(100.0 * (count(*) FILTER (WHERE unit_price = 0)) / NULLIF(count(*), 0), 3) AS DECIMAL(6,3)) AS pct_of_lines,
       count(DISTINCT CASE WHEN unit_price = 0 THEN order_id END) AS orders_affected
FROM lines
