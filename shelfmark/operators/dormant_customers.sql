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
as_of_day AS (SELECT max(order_date) AS d FROM cur WHERE status = 'delivered')
, days AS (SELECT DISTINCT shop_id, order_date FROM cur WHERE status = 'delivered'),
rh AS (SELECT shop_id, count(*) AS n, CAST(round(datediff('day', min(order_date), max(order_date)) / (count(*) - 1)) AS INTEGER) AS usual_gap,
              CAST(datediff('day', max(order_date), (SELECT d FROM as_of_day)) AS INTEGER) AS idle_days
       FROM days GROUP BY 1 HAVING count(*) >= 5),
own AS (SELECT shop_id, arg_max(rep_id, (order_date, order_id)) AS rep_id FROM cur GROUP BY 1),
mg AS (SELECT shop_id, legal_name, channel, town, sum(margin) AS m FROM ds GROUP BY 1, 2, 3, 4)
SELECT mg.shop_id, legal_name, channel, town, r.name AS rep_name, usual_gap, idle_days,
       CAST(round(idle_days / usual_gap, 1) AS DECIMAL(8,1)) AS times_gap, CAST(round(m / 24, 0) AS DECIMAL(18,0)) AS monthly_margin
FROM rh JOIN mg ON mg.shop_id = rh.shop_id JOIN own ON own.shop_id = rh.shop_id JOIN sales_reps r ON r.rep_id = own.rep_id
WHERE idle_days > greatest(3 * usual_gap, 30) ORDER BY monthly_margin DESC, mg.shop_id LIMIT 25
