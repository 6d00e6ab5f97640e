-- The items of every valid search response.
SELECT
    search_address, (place - 1)::INT AS pos, response_id, fetched_at,
    item ->> 'pId' AS premise_id,
    regexp_replace(item ->> 'address', '[^a-zA-Z0-9 \n.]', '', 'g') AS address,
    item ->> 'streetNumber' AS street_number,
    item ->> 'city' AS city,
    item ->> 'zip' AS zip,
    item ->> 'serviceType' AS service_type,
    item ->> 'address' AS returned
FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place FROM valid_answers)
