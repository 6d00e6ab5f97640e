-- Each master address's seed number.
SELECT address_id, row_number() OVER (ORDER BY full_address NULLS FIRST, address_id) AS object_id FROM addresses
