-- Every distinct status response with its own messages, outcome and status.
WITH documents AS (
    SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM status_responses
), message_lists AS (
    SELECT * EXCLUDE (doc), doc IS NOT NULL AS is_json,
        CASE WHEN json_type(doc, '$.Items') = 'ARRAY' THEN list_transform(
            json_extract(doc, '$.Items[*]'),
            lambda item: CASE WHEN json_type(item, '$.message') = 'VARCHAR' THEN item ->> 'message' END
        ) END AS messages
    FROM documents
)
SELECT *,
    CASE
        WHEN len(messages) = 0 THEN 'empty'
        WHEN list_count(messages) = len(messages) THEN 'ok'
        WHEN messages[1] IS NOT NULL THEN 'partial'
        ELSE 'error'
    END AS outcome,
    CASE outcome
        WHEN 'ok' THEN regexp_replace(replace(messages[-1], '\u00a0', ' '), '[^\x09-\x0D\x20-\x7E]', '', 'g')
        WHEN 'empty' THEN 'No Update Available'
        ELSE 'Status Retrieval Error'
    END AS status
FROM message_lists
