-- The master addresses of the default single city.
SELECT * FROM addresses WHERE upper(rtrim(city, ' ')) = 'O''DRUMMEL'
