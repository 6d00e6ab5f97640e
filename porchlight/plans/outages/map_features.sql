-- The features of the status map.
SELECT object_id, if(rtrim(city, ' ') <> '', upper(rtrim(city, ' ')), 'UNKNOWN') AS city_key,
    longitude, latitude, full_address, status
FROM located_addresses
