WITH cur AS (
    SELECT order_id, order_date, shop_id, rep_id, order_channel, status, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
          FROM order_headers) t
    WHERE rn = 1
),
as_of_day AS (SELECT max(order_date) AS d FROM cur WHERE status = 'delivered'),
act AS (SELECT DISTINCT shop_id, date_trunc('month', order_date) AS month FROM cur WHERE status = 'delivered'),
coh AS (SELECT *, min(month) OVER (PARTITION BY shop_id) AS cohort FROM act),
k AS (SELECT *, CAST(datediff('month', cohort, month) AS INTEGER) AS k FROM coh)
SELECT strftime(cohort, '%Y-%m') AS cohort, count(*) FILTER (WHERE k = 0) AS m0, count(*) FILTER (WHERE k = 1) AS m1,
       count(*) FILTER (WHERE k = 2) AS m2, count(*) FILTER (WHERE k = 3) AS m3,
       count(*) FILTER (WHERE k = 6) AS m6, count(*) FILTER (WHERE k = 12) AS m12
FROM k GROUP BY cohort ORDER BY 1
