-- uses: usable_readings
-- The station-hours of the last day that are followed by another, with what happened in that one.
WITH hours AS (
    SELECT station_id, local_day, hour_start, min(available_bikes) AS fewest,
           arg_max(available_bikes, api_request_at) AS bikes,
           arg_max(total_docks, api_request_at) AS docks
    FROM usable_readings GROUP BY ALL
)
SELECT h.station_id, h.hour_start, h.bikes AS current_bikes, h.docks AS total_docks,
       n.bikes AS actual_bikes, n.fewest = 0 AS ran_empty
FROM hours h JOIN hours n
  ON n.station_id = h.station_id AND n.hour_start = h.hour_start + INTERVAL 1 HOUR
WHERE h.local_day = (SELECT max(local_day) FROM hours)
