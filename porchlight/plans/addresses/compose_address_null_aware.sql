-- Each master address's search text, where null may mean absent.
SELECT id AS address_id, null_aware AS search_address FROM search_texts WHERE source = 'addresses'
