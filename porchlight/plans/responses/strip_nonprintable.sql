-- The labelled notices, fully cleaned.
SELECT label_id, regexp_replace(replace(message, '\u00a0', ' '), '[^\x09-\x0D\x20-\x7E]', '', 'g') AS message
FROM message_labels
