-- The cities, numbered from the largest.
SELECT *, row_number() OVER (ORDER BY points DESC, city_key) AS position FROM city_counts
