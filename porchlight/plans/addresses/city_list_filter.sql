-- The master addresses of the default list of cities.
SELECT * FROM addresses WHERE upper(rtrim(city, ' ')) IN ('VARNMOOR', 'TESSAVY COVE', 'ST. ILVANE', 'NOWHEREHOLT')
