-- The labelled notices with doubly escaped no-break spaces repaired.
SELECT label_id, replace(message, '\u00a0', ' ') AS message FROM message_labels
