-- The worklist with its search texts.
SELECT object_id,
    prefix_type, prefix_direction, street_name, street_type, suffix_direction, unit_number, city, state, zip_code,
    street_number, full_address, search_address, latitude, longitude, status, changed_at
FROM address_worklist JOIN search_texts ON source = 'worklist' AND id = object_id
