-- The seed table of a new run.
SELECT object_id,
    prefix_type, prefix_direction, street_name, street_type, suffix_direction, unit_number, city, state, zip_code,
    street_number, full_address, search_address, latitude, longitude,
    '' AS status, TIMESTAMP '2024-02-01 00:00:00' AS changed_at
FROM address_searches JOIN seed_row_number USING (address_id)
