WITH _unused AS (SELECT 1)
, b AS (SELECT date_trunc('month', min(order_date)) AS base, date_trunc('month', max(order_date)) AS last FROM order_headers),
m AS (SELECT unnest(generate_series(base, last, INTERVAL 1 MONTH)) AS m, base FROM b)
SELECT p.product_id, strftime(m.m, '%Y-%m') AS year_month,
       CAST(datediff('month', m.base, m.m) AS INTEGER) AS months_from_base,
       CAST(p.list_price AS DOUBLE) * pow(1.012, datediff('month', m.base, m.m)) AS indexed_price
FROM products p, m
