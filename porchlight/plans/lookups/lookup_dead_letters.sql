-- The lookups of a rebuild that were never answered.
WITH needed AS (
    SELECT 'premise' AS kind, search_address AS lookup_key, count(*) AS waiting_rows
    FROM address_searches WHERE city_key <> '' GROUP BY ALL
    UNION ALL
    SELECT 'status', premise_id, count(*) FROM city_matches GROUP BY ALL
)
SELECT kind, lookup_key, waiting_rows, count(response_id) AS calls, max(fetched_at) AS last_call_at
FROM needed LEFT JOIN logged_calls USING (kind, lookup_key)
WHERE lookup_key IS NOT NULL
GROUP BY ALL
HAVING bool_or(accepted) IS NOT TRUE
