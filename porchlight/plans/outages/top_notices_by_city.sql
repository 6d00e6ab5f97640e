-- The three most widespread notices of each city.
SELECT city_key, (row_number() OVER (PARTITION BY city_key ORDER BY count(*) DESC, s.status))::INT AS notice_rank,
    s.status, count(*) AS premises, premises / sum(premises) OVER (PARTITION BY city_key) AS share
FROM cached_premises JOIN classify_status s USING (premise_id)
WHERE city_key <> '' AND outcome = 'ok'
GROUP BY city_key, s.status
QUALIFY notice_rank <= 3
