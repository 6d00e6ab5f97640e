-- The number of master addresses per city.
SELECT upper(rtrim(city, ' ')) AS city_key, count(*) AS points FROM addresses WHERE rtrim(city, ' ') <> '' GROUP BY ALL
