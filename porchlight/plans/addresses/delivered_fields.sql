-- The delivered lines other than headers, with their fields as text.
WITH split AS (
    SELECT line_id, regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),){13}') AS well_formed,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) AS f
    FROM address_file_lines
    WHERE line_text IS DISTINCT FROM 'prefix_type,prefix_direction,street_name,street_type,suffix_direction,'
        || 'unit_number,city,state,zip_code,street_number,full_address,latitude,longitude'
)
SELECT line_id, f[1] AS prefix_type, f[2] AS prefix_direction, f[3] AS street_name, f[4] AS street_type,
    f[5] AS suffix_direction, f[6] AS unit_number, f[7] AS city, f[8] AS state, f[9] AS zip_code,
    f[10] AS street_number, f[11] AS full_address, f[12] AS latitude, f[13] AS longitude,
    well_formed IS TRUE AS well_formed
FROM split
