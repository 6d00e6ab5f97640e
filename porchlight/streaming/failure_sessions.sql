-- The bursts of at least three failed calls for one premise.
WITH marked AS (
    SELECT premise_id, fetched_at, attempt,
        fetched_at > lag(fetched_at) OVER (PARTITION BY premise_id ORDER BY fetched_at) + INTERVAL 5 MINUTE AS opens
    FROM classified_responses
    WHERE premise_id IS NOT NULL AND NOT is_json
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY premise_id ORDER BY fetched_at) AS burst FROM marked
)
SELECT premise_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    count(*) AS failures, max(attempt) AS max_attempt
FROM numbered
GROUP BY premise_id, burst
HAVING failures >= 3
