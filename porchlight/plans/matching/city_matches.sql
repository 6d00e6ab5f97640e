-- The candidates in their address's city.
SELECT * EXCLUDE (city_match, zip_match) FROM candidate_expansion WHERE city_match
