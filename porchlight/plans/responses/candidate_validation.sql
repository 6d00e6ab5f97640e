-- The missing and over-long fields of returned premises.
WITH fields AS (
    SELECT search_address, pos,
        unnest(['address', 'street_number', 'city', 'zip', 'premise_id', 'service_type', 'status']) AS field,
        unnest([address, street_number, city, zip, premise_id, service_type, coalesce(status, '')]) AS content,
        unnest([254, 20, 50, 20, 20, 10, 1000]) AS width
    FROM parse_premises LEFT JOIN classify_status USING (premise_id)
)
SELECT search_address, pos, field, if(content IS NULL, 'missing', 'too_long') AS problem,
    length(content)::INT AS value_length
FROM fields
WHERE content IS NULL OR length(content) > width
