-- The worklist with its pending rows resolved.
SELECT * FROM update_by_seed SEMI JOIN pending_seed_filter USING (object_id)
UNION ALL
SELECT * FROM worklist_seeds ANTI JOIN pending_seed_filter USING (object_id)
