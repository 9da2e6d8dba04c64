WITH cur AS (
    SELECT order_id, order_date, shop_id, rep_id, order_channel, status, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
          FROM order_headers) t
    WHERE rn = 1
)
, d AS (SELECT DISTINCT order_date AS d FROM cur WHERE status = 'delivered'),
g AS (SELECT d, d - CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS grp FROM d)
SELECT min(d) AS start_date, max(d) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY grp ORDER BY days DESC, start_date LIMIT 3
