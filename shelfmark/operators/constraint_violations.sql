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
)
SELECT 'shop_key' AS rule, (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM shops GROUP BY shop_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'product_key', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM products GROUP BY product_id HAVING count(*) > 1))
UNION ALL SELECT 'line_key', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM lines GROUP BY order_id, line HAVING count(*) > 1))
UNION ALL SELECT 'shop_channel', (SELECT count(*) FROM shops WHERE channel IS NULL OR channel NOT IN ('kiosk', 'grocery', 'self_service', 'minimarket', 'supermarket', 'distributor'))
UNION ALL SELECT 'order_channel', (SELECT count(*) FROM cur WHERE order_channel IS NULL OR order_channel NOT IN ('presale', 'whatsapp', 'counter', 'web'))
UNION ALL SELECT 'order_status', (SELECT count(*) FROM cur WHERE status IS NULL OR status NOT IN ('delivered', 'cancelled', 'pending'))
UNION ALL SELECT 'order_shop', (SELECT count(*) FROM cur c WHERE NOT EXISTS (SELECT 1 FROM shops s WHERE s.shop_id = c.shop_id))
UNION ALL SELECT 'order_rep', (SELECT count(*) FROM cur c WHERE NOT EXISTS (SELECT 1 FROM sales_reps r WHERE r.rep_id = c.rep_id))
UNION ALL SELECT 'line_order', (SELECT count(*) FROM lines l WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id))
UNION ALL SELECT 'line_product', (SELECT count(*) FROM lines l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id))
