-- Each search's result after at most three replayed calls.
SELECT lookup_key AS search_address, if(error IS NULL, body, NULL) AS body, attempts, error
FROM replayed_calls
WHERE kind = 'premise' AND attempts <= 3 AND (error IS NULL OR attempts = 3)
QUALIFY attempts = min(attempts) OVER (PARTITION BY lookup_key)
