-- The match whose text is closest to each address.
SELECT address_id, pos, premise_id, address,
    levenshtein(upper(regexp_replace(full_address, '[^a-zA-Z0-9 \n.]', '', 'g')), upper(address))::INT AS distance
FROM candidate_expansion JOIN addresses USING (address_id)
WHERE city_match AND premise_id IS NOT NULL AND distance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY distance, zip_match DESC, pos) = 1
