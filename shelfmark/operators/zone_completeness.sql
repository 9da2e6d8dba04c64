SELECT count(*) AS rows, count(zone) AS filled, count(*) - count(zone) AS missing,
       CAST(round(100.0 * (count(*) - count(zone)) / NULLIF(count(*), 0), 2) AS DECIMAL(5,2)) AS pct_missing
FROM shops
