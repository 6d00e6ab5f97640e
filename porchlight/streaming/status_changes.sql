-- The readings whose status differs from the one before.
SELECT response_id, premise_id, fetched_at,
    lag(status) OVER (PARTITION BY premise_id ORDER BY fetched_at, response_id) AS old_status, status AS new_status
FROM status_readings
QUALIFY old_status <> new_status
