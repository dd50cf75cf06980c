-- uses: weather_readings, origins=weather_positions, targets=weather_positions, distances
WITH hourly AS (
    SELECT station_id, hour_start,
           avg(air_temperature + 0.0065 * station_altitude) AS sea_level_temp
    FROM weather_readings GROUP BY ALL HAVING sea_level_temp IS NOT NULL
), neighbours AS (
    SELECT * FROM distances WHERE station_id <> other_id AND distance_m <= 15000
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, other_id) <= 8
)
SELECT own.station_id, own.hour_start, own.sea_level_temp, count(*)::INT AS neighbour_count,
       median(other.sea_level_temp) AS neighbour_median,
       round(abs(own.sea_level_temp - neighbour_median), 6) > 4 AS suspect
FROM hourly own
JOIN neighbours USING (station_id)
JOIN hourly other ON other.station_id = other_id AND other.hour_start = own.hour_start
GROUP BY own.station_id, own.hour_start, own.sea_level_temp
HAVING count(*) >= 3
