-- uses: weather_readings
SELECT station_id, latitude, longitude
FROM weather_readings
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
QUALIFY observation_timestamp = max(observation_timestamp) OVER (PARTITION BY station_id)
