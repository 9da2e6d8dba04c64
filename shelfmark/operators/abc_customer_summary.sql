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
, v AS (SELECT shop_id, legal_name, channel, town, sum(net) AS r, sum(margin) AS mg FROM ds GROUP BY 1, 2, 3, 4),
g AS (SELECT *, row_number() OVER (ORDER BY mg DESC, shop_id) AS position,
             sum(mg) OVER (ORDER BY mg DESC, shop_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(mg) OVER () AS total, count(*) OVER () AS n FROM v),
c AS (SELECT *, 100.0 * cum / NULLIF(total, 0) AS cum_pct,
             CASE WHEN 100.0 * cum / NULLIF(total, 0) <= 80 THEN 'A'
                  WHEN 100.0 * cum / NULLIF(total, 0) <= 95 THEN 'B' ELSE 'C' END AS class FROM g)
SELECT class, count(*) AS shops, CAST(round(100.0 * (count(*)) / NULLIF(max(n), 0), 1) AS DECIMAL(5,1)) AS pct_shops, CAST(round(sum(r), 0) AS DECIMAL(18,0)) AS revenue,
       CAST(round(sum(mg), 0) AS DECIMAL(18,0)) AS margin, CAST(round(100.0 * (sum(mg)) / NULLIF(max(total), 0), 1) AS DECIMAL(6,1)) AS pct_margin,
       CAST(round(avg(mg), 0) AS DECIMAL(18,0)) AS avg_margin
FROM c GROUP BY class ORDER BY class
