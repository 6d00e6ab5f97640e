-- The addresses that yield no account, and why.
SELECT address_id, city, full_address, search_address, CASE
    WHEN coalesce(city_key, '') = '' THEN 'blank_city'
    WHEN NOT searchable THEN 'no_search_address'
    WHEN NOT answered THEN 'no_valid_response'
    WHEN NOT with_candidates THEN 'no_candidates'
    ELSE 'other_city'
END AS reason
FROM match_progress
WHERE NOT city_matched
