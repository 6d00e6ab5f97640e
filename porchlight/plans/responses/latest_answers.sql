-- The newest valid answer to each search.
SELECT * FROM valid_answers
WHERE search_address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_address ORDER BY fetched_at DESC, response_id DESC) = 1
