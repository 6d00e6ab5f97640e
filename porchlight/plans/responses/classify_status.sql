-- The outcome and status of each logged premise's newest JSON response.
SELECT premise_id, CASE WHEN is_json THEN r.fetched_at END AS fetched_at, outcome, status
FROM classified_responses r
WHERE premise_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY premise_id ORDER BY is_json DESC, r.fetched_at DESC, response_id DESC) = 1
