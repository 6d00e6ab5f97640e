-- The candidates that are rejected for their city.
SELECT address_id, pos, city, premise_id, address, cand_city, cand_zip
FROM candidate_expansion JOIN addresses USING (address_id)
WHERE NOT city_match
