-- The cache once every status response has arrived.
SELECT a.* REPLACE (
    if(fetched_at IS NULL, a.status, s.status) AS status, coalesce(fetched_at, changed_at) AS changed_at
)
FROM account_cache a LEFT JOIN classify_status s USING (premise_id)
