-- Each unresolved address's nearest resolved one. 250 m span less than 0.003 degrees of latitude.
WITH unresolved AS (
    SELECT * FROM located_addresses WHERE rtrim(status, ' ') = ''
), nearest AS (
    SELECT u.object_id, r.object_id AS neighbour_id, r.status, 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(r.latitude - u.latitude) / 2) ^ 2
        + sin(radians(90 - abs(u.latitude))) * sin(radians(90 - abs(r.latitude)))
            * sin(radians(r.longitude - u.longitude) / 2) ^ 2
    ))) AS distance_m
    FROM unresolved u JOIN located_addresses r ON r.latitude BETWEEN u.latitude - 0.003 AND u.latitude + 0.003
    WHERE rtrim(r.status, ' ') <> '' AND r.status NOT ILIKE 'error%' AND distance_m <= 250
    QUALIFY row_number() OVER (PARTITION BY u.object_id ORDER BY distance_m, r.object_id) = 1
)
SELECT object_id, neighbour_id, nearest.status, distance_m FROM unresolved LEFT JOIN nearest USING (object_id)
