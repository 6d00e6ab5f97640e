-- Each address with every premise that its search returns.
SELECT address_id, pos, search_address, premise_id, address,
    p.street_number AS cand_street_number, p.city AS cand_city, zip AS cand_zip, service_type,
    (upper(a.city) = upper(p.city)) IS TRUE AS city_match,
    (zip_code = zip) IS TRUE AS zip_match
FROM address_searches a JOIN parse_premises p USING (search_address)
WHERE city_key <> ''
