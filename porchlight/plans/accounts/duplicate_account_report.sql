-- How far the rows of each repeated premise agree.
SELECT premise_id, count(*) AS copies, min(object_id) AS first_object_id,
    count(DISTINCT address) AS addresses, count(DISTINCT upper(rtrim(city, ' '))) AS cities,
    count(DISTINCT zip) AS zips, count(DISTINCT status) AS statuses,
    addresses > 1 OR cities > 1 OR zips > 1 AS conflicting
FROM account_cache
WHERE premise_id IS NOT NULL
GROUP BY premise_id
HAVING copies > 1
