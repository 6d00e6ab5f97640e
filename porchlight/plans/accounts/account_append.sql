-- The cache followed by a new discovery.
SELECT * FROM account_cache
UNION ALL
SELECT * REPLACE (object_id + (SELECT coalesce(max(object_id), 0) FROM account_cache) AS object_id)
FROM discovered_accounts
