-- uses: usable_readings, distances
-- Every step gives each hour its first pair whose stations are both still free.
WITH RECURSIVE closing AS (
    SELECT station_id, hour_start, available_bikes AS bikes, total_docks AS docks
    FROM usable_readings
    QUALIFY api_request_at = max(api_request_at) OVER (PARTITION BY station_id, hour_start)
), pairs AS (
    SELECT d.hour_start, d.station_id AS donor_id, r.station_id AS receiver_id,
           floor(distance_m + 0.5)::BIGINT AS distance_m,
           least(d.bikes - d.docks // 2, r.docks // 2 - r.bikes) AS bikes_to_move
    FROM closing d
    JOIN distances USING (station_id)
    JOIN closing r ON r.station_id = other_id AND r.hour_start = d.hour_start
    WHERE distances.distance_m <= 1000 AND d.bikes >= 0.8 * d.docks AND r.bikes <= 0.2 * r.docks
), chosen(hour_start, taken) AS (
    SELECT DISTINCT hour_start, []::BIGINT[] FROM pairs
    UNION ALL
    SELECT hour_start,
           taken || first([donor_id, receiver_id] ORDER BY distance_m, donor_id, receiver_id)
    FROM chosen JOIN pairs USING (hour_start)
    WHERE NOT list_has_any(taken, [donor_id, receiver_id])
    GROUP BY hour_start, taken
)
SELECT p.*
FROM pairs p JOIN chosen c
  ON c.hour_start = p.hour_start AND donor_id = taken[-2] AND receiver_id = taken[-1]
