WITH _unused AS (SELECT 1)
, span AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS ts FROM order_headers),
d AS (SELECT CAST(ts AS DATE) AS day FROM span)
SELECT CAST(dayofweek(day) AS INTEGER) AS weekday, dayname(day) AS day_name, count(*) AS inactive_days
FROM d WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_date = day)
GROUP BY 1, 2 ORDER BY 1
