-- The cache without statuses.
SELECT * REPLACE (NULL::VARCHAR AS status, TIMESTAMP '2024-02-01 00:00:00' AS changed_at) FROM account_cache
