-- The form-encoded request for each key.
SELECT kind, lookup_key,
    'https://example.invalid/lookup?key='
        || replace(replace(replace(url_encode(lookup_key), '%20', '+'), '%2A', '*'), '~', '%7E') AS url,
    rows_served
FROM lookup_keys
