-- The items per lookup, day and set of keys.
SELECT kind, fetched_at::DATE AS day,
    coalesce(array_to_string(list_sort(list_distinct(json_keys(item))), ','), '') AS key_set,
    count(*) AS items, min(fetched_at) AS first_seen_at
FROM (SELECT kind, fetched_at, unnest(json_extract(items, '$[*]')) AS item FROM logged_calls)
WHERE json_type(item) = 'OBJECT'
GROUP BY ALL
