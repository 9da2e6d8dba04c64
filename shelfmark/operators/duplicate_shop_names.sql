WITH _unused AS (SELECT 1)
, k AS (SELECT *, lower(strip_accents(legal_name)) AS key FROM shops),
g AS (SELECT key, count(*) AS shops, min(legal_name) AS name,
             string_agg(CAST(shop_id AS VARCHAR), ',' ORDER BY shop_id) AS shop_ids,
             string_agg(DISTINCT town, ',' ORDER BY town) AS towns
      FROM k GROUP BY key HAVING count(*) > 1)
SELECT name, shops, shop_ids, towns FROM g ORDER BY shops DESC, name LIMIT 15
