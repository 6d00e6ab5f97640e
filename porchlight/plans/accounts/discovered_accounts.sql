-- The rows of a rebuilt account table, numbered here in order of discovery.
SELECT row_number() OVER (ORDER BY s.object_id, pos) AS object_id,
    address, cand_street_number AS street_number, cand_city AS city, cand_zip AS zip, premise_id, service_type,
    coalesce(status, 'Status Retrieval Error') AS status, TIMESTAMP '2024-02-01 00:00:00' AS changed_at
FROM city_matches JOIN seed_row_number s USING (address_id) LEFT JOIN classify_status USING (premise_id)
