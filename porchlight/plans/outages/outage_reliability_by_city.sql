-- Interruptions and hours without power per city, up to the end of the incident.
WITH counted AS (
    SELECT premise_id, (epoch_us(least(ended_at, TIMESTAMP '2024-01-15')) - epoch_us(started_at)) / 3600000000 AS hours
    FROM outage_spells
    WHERE started_at < TIMESTAMP '2024-01-15'
)
SELECT city_key, count(DISTINCT c.premise_id) AS premises, count(DISTINCT counted.premise_id) AS affected,
    count(hours) / premises AS saifi, coalesce(sum(hours), 0) / premises AS saidi_hours, avg(hours) AS caidi_hours
FROM cached_premises c LEFT JOIN counted ON counted.premise_id = c.premise_id
WHERE city_key <> ''
GROUP BY city_key
