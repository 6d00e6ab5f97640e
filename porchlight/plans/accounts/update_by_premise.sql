-- The cache with every premise refreshed.
SELECT a.* REPLACE (e.status AS status, TIMESTAMP '2024-02-01 00:00:00' AS changed_at)
FROM account_cache a JOIN status_enrichment e USING (object_id)
WHERE a.premise_id IS NOT NULL
UNION ALL
SELECT * FROM account_cache WHERE premise_id IS NULL
