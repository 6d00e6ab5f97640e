-- The buildings with more units than the master table lists.
SELECT city_key, a.search_address, count(DISTINCT a.address_id) AS listed, count(DISTINCT address) AS units,
    count(DISTINCT premise_id) AS premises, units - listed AS extra_units
FROM address_searches a
LEFT JOIN city_matches m ON m.address_id = a.address_id AND cand_street_number = street_number
GROUP BY city_key, a.search_address
HAVING units > listed
