-- The per-address table after a complete run.
SELECT s.* REPLACE (
    coalesce(new_status, status) AS status,
    if(new_status IS NULL, changed_at, TIMESTAMP '2024-02-01 00:00:00') AS changed_at
)
FROM seed_table s LEFT JOIN place_statuses p
    ON p.search_address = s.search_address AND match_city = upper(city) AND p.zip = zip_code
