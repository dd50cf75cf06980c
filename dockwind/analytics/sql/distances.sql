-- uses: origins=bike_positions, targets=bike_positions
SELECT a.station_id, b.station_id AS other_id,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS distance_m
FROM origins a, targets b
