-- The premises reached by searching for returned addresses again and again.
WITH RECURSIVE searched (text, step) USING KEY (text) AS (
    SELECT DISTINCT upper(search_address), 0 FROM address_searches WHERE city_key <> '' AND search_address IS NOT NULL
    UNION ALL
    SELECT DISTINCT upper(address), step + 1
    FROM searched JOIN parse_premises ON upper(search_address) = text
    WHERE upper(address) NOT IN (SELECT text FROM recurring.searched)
)
SELECT premise_id, step AS first_round, text AS found_by
FROM searched JOIN parse_premises ON upper(search_address) = text
WHERE premise_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY premise_id ORDER BY step, text) = 1
