-- The worklist once every row has arrived: the same as after resuming it in one go.
SELECT * FROM address_status_resume
