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
SELECT strftime(cohort, '%Y-%m') AS cohort, count(*) FILTER (WHERE k = 0) AS new_shops,
       CAST(round(100.0 * (count(*) FILTER (WHERE k = 1)) / NULLIF(count(*) FILTER (WHERE k = 0), 0), 1) AS DECIMAL(5,1)) AS ret_1_pct, CASE WHEN cohort + INTERVAL 3 MONTH <= (SELECT d FROM as_of_day) THEN CAST(round(100.0 * (count(*) FILTER (WHERE k = 3)) / NULLIF(count(*) FILTER (WHERE k = 0), 0), 1) AS DECIMAL(5,1)) END AS ret_3_pct, CASE WHEN cohort + INTERVAL 6 MONTH <= (SELECT d FROM as_of_day) THEN CAST(round(100.0 * (count(*) FILTER (WHERE k = 6)) / NULLIF(count(*) FILTER (WHERE k = 0), 0), 1) AS DECIMAL(5,1)) END AS ret_6_pct, CASE WHEN cohort + INTERVAL 12 MONTH <= (SELECT d FROM as_of_day) THEN CAST(round(100.0 * (count(*) FILTER (WHERE k = 12)) / NULLIF(count(*) FILTER (WHERE k = 0), 0), 1) AS DECIMAL(5,1)) END AS ret_12_pct
FROM k GROUP BY cohort ORDER BY 1
