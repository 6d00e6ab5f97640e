-- The number of cached cities.
SELECT cities FROM run_summary
