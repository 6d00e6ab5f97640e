-- The cached accounts in the cities of the worklist.
SELECT * FROM account_cache
WHERE rtrim(city, ' ') <> '' AND upper(rtrim(city, ' ')) IN (SELECT upper(rtrim(city, ' ')) FROM address_worklist)
