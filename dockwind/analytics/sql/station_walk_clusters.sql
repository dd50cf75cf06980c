-- uses: distances
WITH RECURSIVE links AS (
    SELECT station_id, other_id FROM distances WHERE distance_m <= 500
), reached(station_id, origin) AS (
    SELECT station_id, station_id FROM origins
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (station_id) WHERE origin < other_id
)
SELECT station_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, link_count
FROM (SELECT station_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
JOIN (SELECT station_id, count(*) - 1 AS link_count FROM links GROUP BY ALL) USING (station_id)
