-- The failure rate of status lookups over a sliding hour.
WITH placed AS (
    SELECT is_json, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM classified_responses
    WHERE logged_at <= fetched_at + INTERVAL 2 HOUR
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS calls, count(*) FILTER (NOT is_json) AS failures, failures / calls AS failure_rate
FROM placed
GROUP BY window_start
