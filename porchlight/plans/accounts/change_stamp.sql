-- Each cached account's old and new stamp.
SELECT object_id, changed_at AS previous_change, TIMESTAMP '2024-02-01 00:00:00' AS changed_at FROM account_cache
