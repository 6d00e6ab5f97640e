-- The master addresses that have a city.
SELECT * FROM addresses WHERE rtrim(city, ' ') <> ''
