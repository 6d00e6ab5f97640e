-- Each delivered line as an address, or the reason it was rejected.
WITH checked AS (
    SELECT line_id, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN length(prefix_type) > 4 OR length(prefix_direction) > 4 OR length(street_name) > 50
            OR length(street_type) > 6 OR length(suffix_direction) > 4 OR length(unit_number) > 10
            OR length(city) > 50 OR length(state) > 2 OR length(zip_code) > 20 OR length(street_number) > 10
            OR length(full_address) > 254 THEN 'too_long'
        WHEN NOT regexp_full_match(latitude, '|[+-]?0*([0-8]?[0-9]([.][0-9]+)?|90([.]0+)?)')
            OR NOT regexp_full_match(longitude, '|[+-]?0*((1[0-7]|[0-9])?[0-9]([.][0-9]+)?|180([.]0+)?)')
            THEN 'bad_coordinate'
    END AS reject_reason
    FROM delivered_fields
), typed AS (
    SELECT f.* EXCLUDE (latitude, longitude, well_formed), c.latitude, c.longitude
    FROM delivered_fields f JOIN coordinate_cast c USING (line_id)
)
SELECT checked.line_id, typed.* EXCLUDE (line_id), reject_reason
FROM checked LEFT JOIN typed ON typed.line_id = if(reject_reason IS NULL, checked.line_id, NULL)
