-- The premises that each answer added or removed.
WITH steps AS (
    SELECT response_id, search_address, fetched_at,
        lag(response_id) OVER (PARTITION BY search_address ORDER BY fetched_at, response_id) AS earlier_id
    FROM valid_answers
    WHERE search_address IS NOT NULL
    QUALIFY earlier_id IS NOT NULL
), sides AS (
    SELECT *, unnest([response_id, earlier_id]) AS listing_id, unnest(['added', 'removed']) AS side FROM steps
)
SELECT s.response_id, premise_id, s.search_address, s.fetched_at, min(side) AS change
FROM sides s JOIN listed_premises p ON p.response_id = listing_id
WHERE premise_id IS NOT NULL
GROUP BY ALL
HAVING min(side) = max(side)
