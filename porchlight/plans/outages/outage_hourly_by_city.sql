-- The premises without power per city and hour.
WITH grid AS (
    SELECT city_key, count(*) AS premises,
        unnest(generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2024-01-15', INTERVAL 1 HOUR)) AS as_of
    FROM cached_premises
    WHERE city_key <> ''
    GROUP BY city_key
), placed AS (
    SELECT city_key, started_at, coalesce(ended_at, 'infinity') AS ended_at
    FROM outage_spells JOIN cached_premises USING (premise_id)
)
SELECT grid.city_key, as_of, premises, count(started_at) AS power_off
FROM grid LEFT JOIN placed ON placed.city_key = grid.city_key AND started_at <= as_of AND ended_at > as_of
GROUP BY ALL
