-- Per city, the premises that have reported and those last without power.
WITH newest AS (
    SELECT * FROM status_readings
    QUALIFY row_number() OVER (PARTITION BY premise_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT city_key, count(*) AS reporting, count(*) FILTER (is_off) AS power_off, max(fetched_at) AS updated_at
FROM newest JOIN cached_premises USING (premise_id)
WHERE city_key <> ''
GROUP BY city_key
