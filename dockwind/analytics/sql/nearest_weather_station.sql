-- uses: bike_readings, targets=weather_positions, distances
SELECT station_id, latitude, longitude, other_id AS weather_station_id, distance_m
FROM (SELECT DISTINCT station_id FROM bike_readings)
LEFT JOIN origins USING (station_id)
LEFT JOIN distances USING (station_id)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, other_id) = 1
