WITH _unused AS (SELECT 1)
, k AS (SELECT *, lower(strip_accents(legal_name)) AS key FROM shops),
g AS (SELECT key, count(*) AS times, min(legal_name) AS name,
             string_agg(CAST(shop_id AS VARCHAR), ',' ORDER BY shop_id) AS shop_ids
      FROM k GROUP BY key HAVING count(*) > 1)
SELECT name, times, shop_ids FROM g ORDER BY times DESC, name LIMIT 10
