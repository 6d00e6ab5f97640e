-- Each premise's newest listing and newest status.
SELECT premise_id, address, city, zip, service_type, p.fetched_at AS listed_at,
    if(s.fetched_at IS NULL, NULL, status) AS status, s.fetched_at AS status_at
FROM listed_premises p LEFT JOIN classify_status s USING (premise_id)
WHERE premise_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY premise_id ORDER BY listed_at DESC, response_id DESC, pos) = 1
