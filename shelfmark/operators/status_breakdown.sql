WITH cur AS (
    SELECT order_id, order_date, shop_id, rep_id, order_channel, status, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
          FROM order_headers) t
    WHERE rn = 1
)
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'delivered') AS delivered,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       CAST(round(100.0 * (count(*) FILTER (WHERE status <> 'delivered')) / NULLIF(count(*), 0), 2) AS DECIMAL(5,2)) AS pct_not_billable
FROM cur
