-- One row per premise, refreshed where it lies in a city of the worklist.
SELECT u.* REPLACE (if(outcome = 'empty', chr(9), '') || u.status AS status)
FROM update_by_premise u JOIN status_enrichment e USING (object_id)
WHERE object_id IN (SELECT object_id FROM dedupe_accounts) AND u.premise_id IN (SELECT premise_id FROM refresh_scope)
UNION ALL
SELECT * FROM dedupe_accounts ANTI JOIN refresh_scope USING (premise_id)
