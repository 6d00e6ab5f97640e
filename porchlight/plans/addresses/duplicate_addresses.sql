-- The addresses that were entered more than once.
SELECT address_id, min(address_id) OVER same AS first_address_id, count(*) OVER same AS group_size
FROM addresses
WHERE rtrim(full_address, ' ') <> ''
WINDOW same AS (PARTITION BY list_transform(
    [full_address, city, zip_code], lambda part: upper(trim(regexp_replace(coalesce(part, ''), ' +', ' ', 'g'), ' '))
))
QUALIFY group_size > 1
