-- The addresses with a match that is without power although their own status does not say so.
SELECT address_id, a.status, count(DISTINCT premise_id) AS premises_off
FROM address_status a
JOIN seed_row_number USING (object_id)
JOIN city_zip_matches USING (address_id)
JOIN classify_status s USING (premise_id)
WHERE s.status ILIKE '%power is off%' AND a.status NOT ILIKE '%power is off%'
GROUP BY ALL
