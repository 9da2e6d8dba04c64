WITH cur AS (
    SELECT order_id, order_date, shop_id, rep_id, order_channel, status, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
          FROM order_headers) t
    WHERE rn = 1
)
SELECT order_id, order_date, CASE WHEN dayofweek(order_date) = 0 THEN order_date + 1 ELSE order_date END AS business_date
FROM cur ORDER BY order_id
