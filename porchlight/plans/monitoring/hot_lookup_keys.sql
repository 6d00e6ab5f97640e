-- The keys with at least 0.15% of their lookup's calls.
SELECT kind, lookup_key, count(*) AS calls, (sum(calls) OVER (PARTITION BY kind))::BIGINT AS total_calls
FROM logged_calls
WHERE lookup_key IS NOT NULL
GROUP BY kind, lookup_key
QUALIFY calls >= 0.0015 * total_calls
