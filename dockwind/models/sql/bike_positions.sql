-- uses: bike_readings
SELECT station_id, latitude, longitude
FROM bike_readings
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
QUALIFY api_request_at = max(api_request_at) OVER (PARTITION BY station_id)
