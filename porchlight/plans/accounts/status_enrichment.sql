-- The current outcome and status of each cached account.
SELECT object_id, premise_id,
    coalesce(outcome, 'error') AS outcome, coalesce(s.status, 'Status Retrieval Error') AS status
FROM account_cache LEFT JOIN classify_status s USING (premise_id)
