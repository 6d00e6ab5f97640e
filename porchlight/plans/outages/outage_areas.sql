-- The contiguous areas without power, found by passing the lowest id on to touching cells.
WITH RECURSIVE dark AS (
    SELECT object_id, latitude, longitude, floor(latitude * 500)::BIGINT AS y, floor(longitude * 500)::BIGINT AS x
    FROM located_addresses
    WHERE contains(lower(status), 'power is off')
), labelled (y, x, area_id) USING KEY (y, x) AS (
    SELECT y, x, min(object_id) FROM dark GROUP BY ALL
    UNION ALL
    SELECT known.y, known.x, min(changed.area_id)
    FROM labelled changed JOIN recurring.labelled known
        ON known.y BETWEEN changed.y - 1 AND changed.y + 1 AND known.x BETWEEN changed.x - 1 AND changed.x + 1
    WHERE changed.area_id < known.area_id
    GROUP BY ALL
)
SELECT area_id, count(DISTINCT (y, x)) AS cells, count(*) AS addresses,
    min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM dark JOIN labelled USING (y, x)
GROUP BY area_id
