-- The cached premises by situation and place.
SELECT CASE grouping(county, city_key, zip) WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'county' ELSE 'total' END
        AS level,
    county, city_key, zip, count(*) AS premises,
    count(*) FILTER (outcome = 'ok' AND s.status ILIKE '%power is off%') AS power_off,
    count(*) FILTER (outcome = 'ok') - power_off AS other_notice,
    count(*) FILTER (outcome = 'empty') AS no_update,
    premises - power_off - other_notice - no_update AS failed
FROM cached_premises LEFT JOIN classify_status s USING (premise_id) LEFT JOIN postal_areas ON zip_code = zip
GROUP BY ROLLUP (county, city_key, zip)
HAVING premises > 0
