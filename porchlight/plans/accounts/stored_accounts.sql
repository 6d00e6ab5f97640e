-- The cache, as it must come back from any store.
SELECT object_id, address, street_number, city, zip, premise_id, service_type, status, changed_at FROM account_cache
