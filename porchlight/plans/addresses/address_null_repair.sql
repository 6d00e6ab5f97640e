-- The master table with null components made empty.
WITH repaired AS (
    SELECT a.* REPLACE (
        coalesce(prefix_type, '') AS prefix_type, coalesce(prefix_direction, '') AS prefix_direction,
        coalesce(street_type, '') AS street_type, coalesce(suffix_direction, '') AS suffix_direction
    ), replace(shape, 'N', 'B') AS shape, search_address AS earlier
    FROM addresses a JOIN search_texts ON source = 'addresses' AND id = address_id
)
SELECT * EXCLUDE (shape, earlier),
    CASE WHEN regexp_full_match(shape, 'BB..|BV.B|VBBB') THEN
        street_number || if(shape[2] = 'V', ' ' || prefix_direction, '') || ' ' || street_name
        || if(shape[3] = 'V', ' ' || street_type, '') || if(shape[4] = 'V', ' ' || suffix_direction, '')
        || if(shape[1] = 'V', ' ' || prefix_type, '')
    END AS search_address,
    search_address IS NOT NULL AND earlier IS NULL AS recovered
FROM repaired
