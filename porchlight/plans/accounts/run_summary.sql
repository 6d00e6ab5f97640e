-- The cache's totals and the completion notice of a run of 90 seconds.
SELECT count(*) AS records, count(DISTINCT upper(rtrim(city, ' '))) AS cities, 1.5::DOUBLE AS minutes,
    records || ' records have been logged spanning ' || cities || ' cities.  The process took 1.5 minutes.'
        || chr(10) || chr(10) || '[SYSTEM GENERATED MESSAGE]' AS message
FROM account_cache
