WITH cur AS (
    SELECT order_id, order_date, shop_id, rep_id, order_channel, status, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
          FROM order_headers) t
    WHERE rn = 1
)
SELECT count(*) AS orders, count(DISTINCT shop_id) AS shops FROM cur WHERE order_channel = 'web'
