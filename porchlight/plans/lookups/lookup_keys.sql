-- The keys that a rebuild and a refresh ask for.
SELECT kind, lookup_key, count(*) AS rows_served
FROM (
    SELECT 'premise' AS kind, search_address AS lookup_key, city FROM address_searches
    UNION ALL
    SELECT 'status', premise_id, city FROM account_cache
)
WHERE lookup_key IS NOT NULL AND rtrim(city, ' ') <> ''
GROUP BY ALL
