-- The runs of congested quarter hours.
WITH quarters AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) AS quarter, count(*) AS made,
        count(*) FILTER (NOT is_json) AS failed,
        quarter - to_minutes(15 * row_number() OVER (ORDER BY quarter)) AS period
    FROM logged_calls
    GROUP BY quarter
    HAVING made >= 5 AND 10 * failed >= 3 * made
)
SELECT min(quarter) AS started_at, max(quarter) + INTERVAL 15 MINUTE AS ended_at,
    sum(made)::BIGINT AS calls, sum(failed)::BIGINT AS failures
FROM quarters
GROUP BY period
