-- Per premise, the outages seen to begin and the notice that went before them.
WITH starts AS (
    SELECT *, CASE
        WHEN is_off THEN 'off'
        WHEN lower(status) = 'no update available' OR NOT regexp_matches(status, '[!-~]') THEN 'clear'
        WHEN regexp_matches(lower(status), '\b((is|was|been) restored|(is|came) back|back on|on again)\b') THEN 'clear'
        WHEN regexp_matches(lower(status), '\b(ended|cancell?ed|called off|no longer|stays on)\b') THEN 'clear'
        ELSE 'warned'
    END AS state
    FROM status_readings
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY premise_id ORDER BY fetched_at, response_id)
), onsets AS (
    SELECT premise_id, lag(state) OVER in_time AS earlier,
        (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER in_time)) / 3600000000 AS hours
    FROM starts
    WINDOW in_time AS (PARTITION BY premise_id ORDER BY fetched_at, response_id)
    QUALIFY is_off AND earlier IS NOT NULL
)
SELECT premise_id, count(*) AS outages, count(*) FILTER (earlier = 'clear') AS unannounced,
    min(hours) FILTER (earlier = 'warned') AS least_notice_hours
FROM onsets
GROUP BY premise_id
