-- The candidates in their address's city and zip.
SELECT * EXCLUDE (city_match, zip_match) FROM candidate_expansion WHERE city_match AND zip_match
