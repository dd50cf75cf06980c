-- uses: weather_readings
SELECT station_id, local_day, count(*) AS reading_count, min(air_temperature) AS min_temp,
       max(air_temperature) AS max_temp, avg(air_temperature) AS mean_temp,
       avg(relative_humidity) FILTER (relative_humidity BETWEEN 0 AND 100) AS mean_humidity,
       max(wind_speed) AS max_wind_speed, max(precipitation) FILTER (precipitation >= 0) AS rain_mm,
       any_value(daily_low_temp ORDER BY observation_timestamp DESC) AS reported_low,
       any_value(daily_high_temp ORDER BY observation_timestamp DESC) AS reported_high
FROM weather_readings
GROUP BY ALL
