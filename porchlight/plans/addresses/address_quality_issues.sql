-- The defects of each master address.
WITH directory AS (
    SELECT zip_code, upper(rtrim(city, ' ')) AS zip_city FROM postal_areas
), located AS (
    SELECT *, city_key IN (SELECT zip_city FROM directory) AS known_city
    FROM address_searches LEFT JOIN directory USING (zip_code)
), tested AS (
    SELECT address_id, unnest([
        CASE WHEN coalesce(city_key, '') = '' THEN 'blank_city' WHEN NOT known_city THEN 'unknown_city' END,
        CASE WHEN zip_city IS NULL THEN 'unknown_zip' END,
        CASE WHEN known_city AND zip_city <> city_key THEN 'zip_of_other_city' END,
        CASE WHEN prefix_type || prefix_direction || street_type || suffix_direction IS NULL THEN 'null_component' END,
        if(rtrim(street_number, ' ') <> '' AND rtrim(street_name, ' ') <> '', NULL, 'no_number_or_name'),
        if(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0), NULL, 'bad_point'),
        CASE WHEN length(prefix_type) > 4 OR length(prefix_direction) > 4 OR length(street_name) > 50
            OR length(street_type) > 6 OR length(suffix_direction) > 4 OR length(unit_number) > 10
            OR length(city) > 50 OR length(state) > 2 OR length(zip_code) > 20 OR length(street_number) > 10
            OR length(full_address) > 254 THEN 'too_long' END
    ]) AS issue
    FROM located
)
SELECT * FROM tested WHERE issue IS NOT NULL
