-- The periods in which each status held.
WITH starts AS (
    SELECT *, row_number() OVER in_time AS place, count(*) OVER (PARTITION BY premise_id) AS total
    FROM status_readings
    WINDOW in_time AS (PARTITION BY premise_id ORDER BY fetched_at, response_id)
    QUALIFY status IS DISTINCT FROM lag(status) OVER in_time
)
SELECT premise_id, row_number() OVER in_time AS version, status, fetched_at AS valid_from,
    lead(fetched_at) OVER in_time AS valid_to, coalesce(lead(place) OVER in_time, total + 1) - place AS readings
FROM starts
WINDOW in_time AS (PARTITION BY premise_id ORDER BY place)
