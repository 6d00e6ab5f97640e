-- The numbers of premises looked up per city, on each day and up to it.
WITH visits AS (
    SELECT city_key, premise_id, fetched_at::DATE AS day, min(day) OVER (PARTITION BY premise_id) AS first_day
    FROM status_responses JOIN cached_premises USING (premise_id)
    WHERE city_key <> ''
    GROUP BY city_key, premise_id, day
)
SELECT city_key, day, count(*) AS premises,
    (sum(count(*) FILTER (day = first_day)) OVER (PARTITION BY city_key ORDER BY day))::BIGINT AS premises_to_date
FROM visits
GROUP BY city_key, day
