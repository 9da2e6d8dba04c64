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
SELECT p.category, CAST(sum(m.net) AS DECIMAL(20,2)) AS revenue
FROM measured m JOIN products p ON p.product_id = m.product_id GROUP BY 1 ORDER BY 1
