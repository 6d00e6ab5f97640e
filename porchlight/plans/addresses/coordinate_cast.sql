-- The coordinates of well-formed delivered lines at the stored precision.
SELECT line_id, TRY_CAST(latitude AS DECIMAL(38, 8)) AS latitude, TRY_CAST(longitude AS DECIMAL(38, 8)) AS longitude
FROM delivered_fields
WHERE well_formed
