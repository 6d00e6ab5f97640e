-- Each master address's search text.
SELECT id AS address_id, search_address FROM search_texts WHERE source = 'addresses'
