-- The responses that tell a premise's status.
SELECT premise_id, fetched_at, response_id, status, contains(lower(status), 'power is off') AS is_off
FROM classified_responses
WHERE premise_id IS NOT NULL AND outcome IN ('ok', 'empty')
