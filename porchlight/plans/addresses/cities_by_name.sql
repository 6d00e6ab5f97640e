-- The cities, numbered by name.
SELECT *, row_number() OVER (ORDER BY city_key) AS position FROM city_counts
