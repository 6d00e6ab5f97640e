-- The worklist with every status brought up to date.
SELECT s.* REPLACE (
    coalesce(new_status, status) AS status,
    if(new_status IS NULL, changed_at, TIMESTAMP '2024-02-01 00:00:00') AS changed_at
)
FROM worklist_seeds s LEFT JOIN first_match_status USING (object_id)
