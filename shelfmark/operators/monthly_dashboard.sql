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
),
sales AS (
    SELECT m.order_id, m.line, m.product_id, m.quantity, m.unit_price, m.discount_pct, m.unit_cost,
           m.gross, m.net, m.margin, c.order_date, c.shop_id, c.rep_id, c.order_channel, c.status,
           s.legal_name, s.channel, s.town, s.zone, r.name AS rep_name, r.zone AS rep_zone,
           p.name AS product_name, p.category, p.subcategory, p.brand
    FROM measured m
    JOIN cur c ON c.order_id = m.order_id
    JOIN shops s ON s.shop_id = c.shop_id
    JOIN products p ON p.product_id = m.product_id
    JOIN sales_reps r ON r.rep_id = c.rep_id
),
ds AS (SELECT * FROM sales WHERE status = 'delivered')
, m AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders,
           count(DISTINCT shop_id) AS buyers, sum(net) AS r, sum(margin) AS mg
    FROM ds GROUP BY 1
), w AS (
    SELECT *, lag(r, 1) OVER (ORDER BY year_month) AS r1, lag(r, 12) OVER (ORDER BY year_month) AS r12,
           avg(r) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma,
           sum(r) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM m
)
SELECT year_month, orders, buyers, CAST(round(r, 0) AS DECIMAL(18,0)) AS revenue, CAST(round(r / orders, 0) AS DECIMAL(18,0)) AS avg_ticket,
       CAST(round(100.0 * (mg) / NULLIF(r, 0), 1) AS DECIMAL(7,1)) AS margin_pct, CAST(round(100.0 * (r - r1) / NULLIF(r1, 0), 1) AS DECIMAL(9,1)) AS mom_pct,
       CAST(round(100.0 * (r - r12) / NULLIF(r12, 0), 1) AS DECIMAL(9,1)) AS yoy_pct, CAST(round(ma, 0) AS DECIMAL(18,0)) AS ma3, CAST(round(run, 0) AS DECIMAL(20,0)) AS running
FROM w ORDER BY year_month
