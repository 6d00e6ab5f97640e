-- The stages of matching that each address passes.
SELECT *,
    search_address IS NOT NULL AS searchable,
    (search_address IN (SELECT search_address FROM latest_answers)) IS TRUE AS answered,
    address_id IN (SELECT address_id FROM candidate_expansion) AS with_candidates,
    address_id IN (SELECT address_id FROM city_matches) AS city_matched,
    address_id IN (SELECT address_id FROM city_zip_matches) AS zip_matched
FROM address_searches
