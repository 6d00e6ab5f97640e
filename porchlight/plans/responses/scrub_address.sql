-- Each currently returned address, as sent and as stored.
SELECT search_address, pos, returned, address
FROM listed_premises WHERE response_id IN (SELECT response_id FROM latest_answers)
