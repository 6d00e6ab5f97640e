-- Addresses and searchable addresses per combination of components.
SELECT shape, count(*) AS addresses, count(search_address) AS searchable, count(null_aware) AS searchable_null_aware
FROM search_texts
WHERE source = 'addresses'
GROUP BY shape
