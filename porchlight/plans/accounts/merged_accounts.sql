-- The cache merged with a new discovery. Inserted rows have no id here, as any new one will do.
WITH found AS (
    SELECT * FROM parse_premises SEMI JOIN city_matches USING (search_address, pos)
    WHERE premise_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY premise_id ORDER BY fetched_at DESC, response_id DESC, pos) = 1
), compared AS (
    SELECT object_id, f.address, f.street_number, f.city, f.zip, premise_id, f.service_type, status, changed_at, CASE
        WHEN object_id IS NULL THEN 'inserted'
        WHEN [f.address, f.street_number, f.city, f.zip, f.service_type]
            IS DISTINCT FROM [c.address, c.street_number, c.city, c.zip, c.service_type] THEN 'updated'
        ELSE 'unchanged'
    END AS action
    FROM found f LEFT JOIN cached_premises c USING (premise_id)
)
SELECT * REPLACE (if(action = 'unchanged', changed_at, TIMESTAMP '2024-02-01 00:00:00') AS changed_at) FROM compared
UNION ALL
SELECT * EXCLUDE (city_key), 'not_found' FROM cached_premises ANTI JOIN found USING (premise_id)
