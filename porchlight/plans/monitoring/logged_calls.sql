-- The distinct calls of both lookups.
SELECT kind, response_id, lookup_key, fetched_at, logged_at, attempt, latency_ms, body,
    doc IS NOT NULL AS is_json,
    CASE WHEN json_type(doc, path) = 'ARRAY' THEN json_extract(doc, path) END AS items,
    if(kind = 'premise', items IS NOT NULL, is_json) AS accepted
FROM (
    SELECT DISTINCT 'premise' AS kind, search_address AS lookup_key, '$.body.Items' AS path, *,
        TRY_CAST(body AS JSON) AS doc
    FROM premise_responses
    UNION ALL
    SELECT DISTINCT 'status', premise_id, '$.Items', *, TRY_CAST(body AS JSON) FROM status_responses
)
