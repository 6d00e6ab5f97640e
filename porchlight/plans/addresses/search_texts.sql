-- The search text of each master address and worklist row, under both readings of a null component.
WITH entries AS (
    SELECT 'addresses' AS source, address_id AS id, * FROM addresses
    UNION ALL BY NAME
    SELECT 'worklist' AS source, object_id AS id, * FROM address_worklist
), shaped AS (
    SELECT *, array_to_string(list_transform(
        [prefix_type, prefix_direction, street_type, suffix_direction],
        lambda part: CASE WHEN part IS NULL THEN 'N' WHEN rtrim(part, ' ') = '' THEN 'B' ELSE 'V' END
    ), '') AS shape
    FROM entries
)
SELECT source, id, shape,
    street_number || ' ' || CASE if(contains(shape, 'N'), translate(shape, 'NBV', '-++'), translate(shape, 'BV', '-+'))
        WHEN '----' THEN street_name
        WHEN '---+' THEN street_name || ' ' || suffix_direction
        WHEN '--+-' THEN street_name || ' ' || street_type
        WHEN '--++' THEN street_name || ' ' || street_type || ' ' || suffix_direction
        WHEN '-+--' THEN prefix_direction || ' ' || street_name
        WHEN '-++-' THEN prefix_direction || ' ' || street_name || ' ' || street_type
        WHEN '+---' THEN street_name || ' ' || prefix_type
    END AS null_aware,
    CASE WHEN NOT contains(shape, 'N') THEN null_aware END AS search_address
FROM shaped
