-- The first cached row of each premise.
SELECT * FROM account_cache QUALIFY object_id = min(object_id) OVER (PARTITION BY premise_id)
