-- The status that the current responses give each worklist row.
SELECT object_id, new_status
FROM worklist_seeds s JOIN place_statuses p
    ON p.search_address = s.search_address AND match_city = upper(city) AND p.zip = zip_code
