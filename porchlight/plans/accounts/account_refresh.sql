-- The cache, cleared and then refreshed in all cities.
SELECT a.* REPLACE (
    CASE WHEN a.premise_id IN (SELECT premise_id FROM account_cache WHERE rtrim(city, ' ') <> '')
        THEN e.status END AS status,
    TIMESTAMP '2024-02-01 00:00:00' AS changed_at
)
FROM account_cache a JOIN status_enrichment e USING (object_id)
