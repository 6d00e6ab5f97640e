-- The new seed table with the statuses of the old worklist.
SELECT s.* REPLACE (
    if(w.object_id IS NULL, '', w.status) AS status, coalesce(w.changed_at, s.changed_at) AS changed_at
), w.object_id AS previous_object_id
FROM seed_table s LEFT JOIN address_worklist w
    ON upper(rtrim(s.full_address, ' ')) = upper(rtrim(w.full_address, ' '))
    AND upper(rtrim(s.city, ' ')) = upper(rtrim(w.city, ' '))
    AND upper(rtrim(s.zip_code, ' ')) = upper(rtrim(w.zip_code, ' '))
QUALIFY row_number() OVER (PARTITION BY s.object_id ORDER BY w.changed_at DESC, w.object_id) = 1
