-- How many addresses of each city pass each stage.
SELECT city_key, count(*) AS addresses,
    count_if(COLUMNS(['searchable', 'answered', 'with_candidates', 'city_matched', 'zip_matched']))::BIGINT,
    count_if(city_matched) / count(*) AS match_rate
FROM match_progress
WHERE city_key <> ''
GROUP BY city_key
