-- The final message of each logged list.
SELECT response_id, premise_id, outcome, messages[-1] AS message FROM classified_responses WHERE messages IS NOT NULL
