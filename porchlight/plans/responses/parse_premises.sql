-- The items of the newest valid answer to each search.
SELECT * EXCLUDE (returned) FROM listed_premises WHERE response_id IN (SELECT response_id FROM latest_answers)
