-- The per-address table after a run over the default list of cities.
SELECT * REPLACE (
    if(upper(rtrim(city, ' ')) IN ('VARNMOOR', 'TESSAVY COVE', 'ST. ILVANE', 'NOWHEREHOLT'), status, '') AS status
)
FROM address_status
