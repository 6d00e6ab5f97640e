-- The number of cached rows.
SELECT records FROM run_summary
