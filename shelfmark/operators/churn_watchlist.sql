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
ds AS (SELECT * FROM sales WHERE status = 'delivered'),
as_of_day AS (SELECT max(order_date) AS d FROM cur WHERE status = 'delivered'),
a AS (SELECT shop_id, legal_name, channel, town, max(order_date) AS last_purchase,
             CAST(datediff('day', max(order_date), (SELECT d FROM as_of_day)) AS INTEGER) AS recency_days,
             count(DISTINCT order_id) AS orders, CAST(sum(net) AS DECIMAL(20,2)) AS revenue,
             CAST(sum(margin) AS DECIMAL(20,2)) AS monetary
      FROM ds GROUP BY 1, 2, 3, 4),
t AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, shop_id) AS INTEGER) AS r,
             CAST(ntile(5) OVER (ORDER BY orders, shop_id) AS INTEGER) AS f,
             CAST(ntile(5) OVER (ORDER BY monetary, shop_id) AS INTEGER) AS m FROM a),
rfm AS (SELECT *, CAST(100 * r + 10 * f + m AS INTEGER) AS code,
        CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'champions'
             WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'loyal'
             WHEN r >= 4 AND f <= 2 THEN 'new_promising'
             WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'at_risk_high_value'
             WHEN r <= 2 AND f >= 3 THEN 'at_risk'
             WHEN r <= 2 AND f <= 2 THEN 'dormant'
             ELSE 'occasional' END AS segment FROM t),
days AS (SELECT DISTINCT shop_id, order_date FROM cur WHERE status = 'delivered'),
rh AS (SELECT shop_id, CAST(round(datediff('day', min(order_date), max(order_date)) / (count(*) - 1)) AS INTEGER) AS gap,
              datediff('day', max(order_date), (SELECT d FROM as_of_day)) AS idle
       FROM days GROUP BY 1 HAVING count(*) >= 5),
idle AS (SELECT shop_id FROM rh WHERE idle > greatest(3 * gap, 30)),
w AS (SELECT shop_id,
             sum(CASE WHEN order_date > (SELECT d FROM as_of_day) - 90 AND order_date <= (SELECT d FROM as_of_day) THEN net END) AS recent,
             sum(CASE WHEN order_date > (SELECT d FROM as_of_day) - 360 AND order_date <= (SELECT d FROM as_of_day) - 90 THEN net END) / 3 AS base
      FROM ds GROUP BY 1),
dropf AS (SELECT shop_id FROM w WHERE base > 0 AND recent > 0 AND recent < 0.6 * base),
base AS (SELECT shop_id, legal_name, sum(margin) AS mg FROM ds GROUP BY 1, 2),
flags AS (SELECT b.shop_id, b.legal_name, b.shop_id IN (SELECT shop_id FROM idle) AS idle_flag,
                 b.shop_id IN (SELECT shop_id FROM dropf) AS drop_flag,
                 b.shop_id IN (SELECT shop_id FROM rfm WHERE segment IN ('at_risk', 'at_risk_high_value')) AS risk_flag, mg
          FROM base b)
SELECT shop_id, legal_name, idle_flag, drop_flag, risk_flag, CAST(round(mg / 24, 0) AS DECIMAL(18,0)) AS monthly_margin
FROM flags WHERE idle_flag OR drop_flag OR risk_flag ORDER BY monthly_margin DESC, shop_id
