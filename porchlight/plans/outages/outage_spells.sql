-- The stretches in which each premise was without power.
WITH counted AS (
    SELECT *, count(*) FILTER (NOT is_off) OVER (
        PARTITION BY premise_id ORDER BY fetched_at, response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS powered_before
    FROM status_readings
)
SELECT premise_id, row_number() OVER (PARTITION BY premise_id ORDER BY powered_before) AS spell,
    min(fetched_at) AS started_at, min(fetched_at) FILTER (NOT is_off) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 3600000000 AS hours, count(*) FILTER (is_off) AS readings
FROM counted
GROUP BY premise_id, powered_before
HAVING readings > 0
