-- How searches end when they may take six replayed calls.
SELECT attempts, error, count(*) AS searches
FROM (
    SELECT * FROM replayed_calls
    WHERE kind = 'premise' AND (error IS NULL OR attempts = 6)
    QUALIFY attempts = min(attempts) OVER (PARTITION BY lookup_key)
)
GROUP BY ALL
