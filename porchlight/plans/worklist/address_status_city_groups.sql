-- The per-address table after the three default launches, stamped by the last that wrote each row.
SELECT s.* REPLACE (changed_at + to_hours(CASE
    WHEN new_status IS NULL THEN 0
    WHEN rtrim(new_status, ' ') = '' THEN 2
    WHEN upper(rtrim(city, ' ')) IN ('VARNMOOR', 'QUILLHAVEN') THEN 0
    WHEN upper(rtrim(city, ' ')) = 'TESSAVY COVE' THEN 1
    ELSE 2
END) AS changed_at)
FROM address_status s LEFT JOIN place_statuses p
    ON p.search_address = s.search_address AND match_city = upper(city) AND p.zip = zip_code
