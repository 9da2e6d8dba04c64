WITH _unused AS (SELECT 1)
, span AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS ts FROM order_headers),
d AS (SELECT CAST(ts AS DATE) AS day FROM span)
SELECT day, CAST(year(day) AS SMALLINT) AS year, CAST(month(day) AS SMALLINT) AS month,
       CAST(day(day) AS SMALLINT) AS day_of_month, CAST(quarter(day) AS SMALLINT) AS quarter,
       strftime(day, '%Y-%m') AS year_month, strftime(day, '%B') AS month_name,
       CAST(dayofweek(day) AS SMALLINT) AS weekday, dayname(day) AS day_name,
       dayofweek(day) IN (0, 6) AS is_weekend,
       EXISTS (SELECT 1 FROM holidays h WHERE h.holiday_date = day) AS is_holiday
FROM d ORDER BY day
