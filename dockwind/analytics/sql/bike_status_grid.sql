-- uses: bike_readings
WITH marks AS (
    SELECT DISTINCT station_id,
           time_bucket(INTERVAL 10 MINUTE, api_request_at) + INTERVAL (10 * unnest(range(7))) MINUTE
               AS grid_at
    FROM bike_readings
)
SELECT m.station_id, grid_at, api_request_at AS source_at, available_bikes, empty_docks,
       total_docks,
       is_active, api_request_at <= grid_at - INTERVAL 10 MINUTE AS carried
FROM marks m ASOF JOIN bike_readings r ON r.station_id = m.station_id AND grid_at >= api_request_at
WHERE api_request_at > grid_at - INTERVAL 60 MINUTE
