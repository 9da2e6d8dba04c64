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
SELECT CASE WHEN unit_price = 0 THEN 'zero_price' ELSE 'discount_below_cost' END AS cause,
       count(*) AS lines, CAST(round(sum(margin), 0) AS DECIMAL(18,0)) AS margin_lost
FROM measured WHERE margin < 0 GROUP BY 1 ORDER BY margin_lost
