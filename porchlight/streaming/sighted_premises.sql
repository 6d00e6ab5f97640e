-- Each premise as it was first sighted in its address's city.
SELECT premise_id, address, street_number, city, zip, service_type,
    fetched_at AS first_seen_at, max(fetched_at) OVER (PARTITION BY premise_id) AS last_seen_at
FROM listed_premises p SEMI JOIN address_searches a
    ON a.search_address = p.search_address AND upper(a.city) = upper(p.city) AND city_key <> ''
WHERE premise_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY premise_id ORDER BY fetched_at, response_id, pos) = 1
