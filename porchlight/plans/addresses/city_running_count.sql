-- Each worklist row's position within its city.
SELECT object_id, upper(rtrim(city, ' ')) AS city_key,
    row_number() OVER (PARTITION BY city_key ORDER BY object_id) AS reviewed
FROM address_worklist
WHERE rtrim(city, ' ') <> ''
