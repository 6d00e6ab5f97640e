-- The id that an append gives each finding.
SELECT
    (SELECT coalesce(max(object_id), 0) FROM account_cache)
        + row_number() OVER (ORDER BY s.object_id, pos) AS object_id,
    s.object_id AS seed_id, pos, premise_id
FROM city_matches JOIN seed_row_number s USING (address_id)
