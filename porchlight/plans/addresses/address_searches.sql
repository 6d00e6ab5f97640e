-- The master addresses with their search text and city key.
SELECT *, upper(rtrim(city, ' ')) AS city_key FROM addresses JOIN compose_address USING (address_id)
