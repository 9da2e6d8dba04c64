WITH cur AS (
    SELECT order_id, order_date, shop_id, rep_id, order_channel, status, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
          FROM order_headers) t
    WHERE rn = 1
)
SELECT shop_id, legal_name, channel, signup_date FROM shops s
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.shop_id = s.shop_id AND c.status = 'delivered') ORDER BY shop_id
