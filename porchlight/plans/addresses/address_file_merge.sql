-- The master table after the delivered lines are merged in.
WITH winners AS (
    SELECT * EXCLUDE (reject_reason), [upper(rtrim(full_address, ' ')), upper(rtrim(city, ' '))] AS identity
    FROM address_file_load
    WHERE rtrim(full_address, ' ') <> '' AND rtrim(city, ' ') <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY identity)
), updated AS (
    SELECT address_id, winners.* EXCLUDE (identity)
    FROM addresses a JOIN winners ON identity = [upper(rtrim(a.full_address, ' ')), upper(rtrim(a.city, ' '))]
)
SELECT *, 'kept' AS action FROM addresses ANTI JOIN updated USING (address_id)
UNION ALL BY NAME
SELECT *, 'updated' AS action FROM updated
UNION ALL BY NAME
SELECT * EXCLUDE (identity), 'inserted' AS action,
    (SELECT coalesce(max(address_id), 0) FROM addresses) + row_number() OVER (ORDER BY line_id) AS address_id
FROM winners ANTI JOIN updated USING (line_id)
