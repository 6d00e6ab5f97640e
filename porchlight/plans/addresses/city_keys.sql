-- Each master address's city and its key.
SELECT address_id, city, upper(rtrim(city, ' ')) AS city_key FROM addresses
