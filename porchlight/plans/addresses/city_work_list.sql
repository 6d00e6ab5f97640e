-- The cities of the master table and of the cache, with both rankings.
SELECT source, upper(rtrim(city, ' ')) AS city_key, count(*) AS points,
    row_number() OVER (PARTITION BY source ORDER BY points DESC, city_key) AS size_rank,
    row_number() OVER (PARTITION BY source ORDER BY city_key) AS name_rank
FROM (SELECT 'addresses' AS source, city FROM addresses UNION ALL SELECT 'account_cache', city FROM account_cache)
WHERE rtrim(city, ' ') <> ''
GROUP BY source, city_key
