-- The cached premises without a success in the two days before the check.
WITH calls AS (
    SELECT premise_id, fetched_at,
        max(fetched_at) FILTER (outcome IN ('ok', 'empty')) OVER (PARTITION BY premise_id) AS last_success_at
    FROM classified_responses
    WHERE fetched_at <= TIMESTAMP '2024-01-15 00:00:00'
), tallies AS (
    SELECT premise_id, last_success_at, count(*) FILTER ((fetched_at <= last_success_at) IS NOT TRUE) AS failures
    FROM calls GROUP BY ALL
)
SELECT premise_id, count(*) AS cached_rows, last_success_at, coalesce(failures, 0) AS failures_since
FROM account_cache LEFT JOIN tallies USING (premise_id)
WHERE premise_id IS NOT NULL AND (last_success_at >= TIMESTAMP '2024-01-13 00:00:00') IS NOT TRUE
GROUP BY ALL
