-- Calls and failures per lookup and hour.
SELECT kind, date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (body IS NULL) AS no_body,
    count(body) FILTER (NOT is_json) AS not_json,
    count(*) FILTER (is_json AND items IS NULL) AS wrong_shape,
    count(items) AS good,
    avg(latency_ms) AS mean_latency_ms
FROM logged_calls
GROUP BY ALL
