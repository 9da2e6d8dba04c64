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
, r AS (SELECT shop_id, legal_name, channel, sum(net) AS r FROM ds GROUP BY 1, 2, 3),
a AS (SELECT *, avg(r) OVER (PARTITION BY channel) AS a FROM r)
SELECT shop_id, legal_name, channel, CAST(round(r, 0) AS DECIMAL(18,0)) AS revenue, CAST(round(a, 0) AS DECIMAL(18,0)) AS channel_avg,
       CAST(round(100.0 * r / a - 100, 1) AS DECIMAL(9,1)) AS pct_above
FROM a WHERE r > a ORDER BY pct_above DESC, shop_id LIMIT 15
