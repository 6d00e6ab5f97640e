-- The heaviest 60 seconds of each hour.
WITH loads AS (
    SELECT fetched_at, count(*) OVER (
        ORDER BY epoch_us(fetched_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS recent
    FROM logged_calls
)
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls, max(recent) AS peak_load,
    first(fetched_at ORDER BY recent DESC, fetched_at) AS peak_at
FROM loads
GROUP BY ALL
