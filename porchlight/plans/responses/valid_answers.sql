-- Every distinct search response that holds an array of items.
SELECT response_id, search_address, fetched_at, json_extract(doc, '$.body.Items[*]') AS items
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM premise_responses)
WHERE json_type(doc, '$.body.Items') = 'ARRAY'
