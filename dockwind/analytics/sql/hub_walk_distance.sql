-- uses: distances, newest_bike_readings
-- Every step relaxes all links at once, until a step changes nothing.
WITH RECURSIVE links AS (
    SELECT * FROM distances WHERE distance_m <= 500
), placed AS (
    SELECT station_id, coalesce(total_docks >= 40, false) AS is_hub
    FROM origins JOIN newest_bike_readings USING (station_id)
), known(station_id, path_m, min_links, changed) AS (
    SELECT station_id, 0::DOUBLE, 0, true FROM placed WHERE is_hub
    UNION ALL
    SELECT other_id, min(path_m + distance_m), min(min_links + (station_id <> other_id)::INT),
           min(path_m + distance_m) IS DISTINCT FROM min(path_m) FILTER (station_id = other_id)
    FROM known JOIN links USING (station_id)
    WHERE (SELECT bool_or(changed) FROM known)
    GROUP BY other_id
)
SELECT station_id, is_hub, min(path_m) AS path_m, min(min_links) AS min_links
FROM placed LEFT JOIN known USING (station_id)
GROUP BY ALL
