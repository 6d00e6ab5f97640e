-- The status that addresses with a given search text, city and zip are given.
SELECT search_address, upper(city) AS match_city, zip,
    if(outcome = 'ok', status, 'ERROR: status lookup failed') AS new_status
FROM parse_premises LEFT JOIN classify_status USING (premise_id)
WHERE outcome IS DISTINCT FROM 'empty' AND rtrim(city, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY search_address, match_city, zip ORDER BY coalesce(outcome, 'error') = 'error', pos
) = 1
