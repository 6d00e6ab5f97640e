-- The worklist with its pending and failed rows resolved.
WITH retried AS (
    SELECT object_id FROM address_worklist WHERE rtrim(status, ' ') = '' OR status ILIKE 'error%'
)
SELECT * FROM update_by_seed SEMI JOIN retried USING (object_id)
UNION ALL
SELECT * FROM worklist_seeds ANTI JOIN retried USING (object_id)
