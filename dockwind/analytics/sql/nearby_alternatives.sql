-- uses: usable_readings, distances
WITH empty AS (
    SELECT station_id, api_request_at FROM usable_readings WHERE available_bikes = 0
), asked AS (
    SELECT * FROM empty JOIN distances USING (station_id)
    WHERE distance_m <= 500 AND other_id <> station_id
), alternatives AS (
    SELECT a.*, available_bikes
    FROM asked a ASOF JOIN usable_readings r
      ON r.station_id = other_id AND a.api_request_at >= r.api_request_at
    WHERE available_bikes > 0 AND r.api_request_at >= a.api_request_at - INTERVAL 15 MINUTE
)
SELECT station_id, api_request_at, count(other_id) OVER moment AS alternative_count,
       other_id AS alternative_id, distance_m, available_bikes AS alternative_bikes
FROM empty LEFT JOIN alternatives USING (station_id, api_request_at)
WINDOW moment AS (PARTITION BY station_id, api_request_at)
QUALIFY row_number() OVER (moment ORDER BY distance_m, other_id) = 1
