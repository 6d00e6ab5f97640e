-- What each key's first six calls return when the logs are replayed.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY kind, lookup_key ORDER BY fetched_at, response_id) AS attempts
    FROM logged_calls
)
SELECT kind, lookup_key, attempts::INT AS attempts, body, CASE
    WHEN body IS NULL THEN 'transport'
    WHEN NOT is_json THEN 'not_json'
    WHEN NOT accepted THEN 'no_items'
END AS error
FROM (SELECT kind, lookup_key, unnest(range(1, 7)) AS attempts FROM lookup_keys)
LEFT JOIN numbered USING (kind, lookup_key, attempts)
