-- Every logged message, cleaned.
SELECT response_id, (place - 1)::INT AS pos, premise_id, fetched_at,
    regexp_replace(replace(sent, '\u00a0', ' '), '[^\x09-\x0D\x20-\x7E]', '', 'g') AS message,
    place = total AS is_last
FROM (
    SELECT response_id, premise_id, fetched_at, len(messages) AS total,
        unnest(messages) AS sent, generate_subscripts(messages, 1) AS place
    FROM classified_responses
)
