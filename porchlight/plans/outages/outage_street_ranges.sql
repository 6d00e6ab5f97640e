-- The ranges of house numbers without power.
WITH houses AS (
    SELECT upper(rtrim(city, ' ')) AS city_key,
        array_to_string(list_transform(
            [prefix_type, prefix_direction, street_name, street_type, suffix_direction],
            lambda part: nullif(upper(rtrim(part, ' ')), '')
        ), ' ') AS street,
        street_number::INT AS house, bool_or(contains(lower(status), 'power is off')) IS TRUE AS is_off
    FROM address_worklist
    WHERE regexp_full_match(street_number, '[0-9]{1,9}') AND rtrim(city, ' ') <> '' AND rtrim(street_name, ' ') <> ''
    GROUP BY ALL
), counted AS (
    SELECT *, count(*) FILTER (NOT is_off) OVER (PARTITION BY city_key, street ORDER BY house) AS powered_before
    FROM houses
)
SELECT city_key, street, min(house) AS from_number, max(house) AS to_number, count(*) AS numbers
FROM counted
WHERE is_off
GROUP BY city_key, street, powered_before
