-- The cached premises whose notice has changed.
SELECT premise_id, address, city, c.status AS old_status, s.status AS new_status, fetched_at
FROM cached_premises c JOIN classify_status s USING (premise_id)
WHERE outcome IN ('ok', 'empty') AND regexp_replace(old_status, '^\t(No Update Available)$', '\1')
    IS DISTINCT FROM regexp_replace(new_status, '^\t(No Update Available)$', '\1')
