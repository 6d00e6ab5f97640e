-- A point for each matched premise.
WITH finders AS (
    SELECT premise_id, address_id, latitude, longitude, (street_number = cand_street_number) IS TRUE AS same_number
    FROM city_matches JOIN addresses USING (address_id)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    QUALIFY row_number() OVER (PARTITION BY premise_id ORDER BY same_number DESC, address_id) = 1
)
SELECT *
FROM (SELECT DISTINCT premise_id FROM city_matches WHERE premise_id IS NOT NULL) LEFT JOIN finders USING (premise_id)
