-- Every distinct response and where it is kept.
SELECT kind, response_id, lookup_key, fetched_at::DATE AS day, fetched_at, body,
    if(accepted, 'archive', 'quarantine') AS destination
FROM logged_calls
