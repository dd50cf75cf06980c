-- uses: steps, weather_readings, nearest_weather_station, newest_bike_readings
WITH demand AS (
    SELECT station_id, hour_start, sum(greatest(-change, 0))::BIGINT AS demand
    FROM steps GROUP BY ALL
), weather AS (
    SELECT station_id AS weather_station_id, hour_start, avg(air_temperature) AS temperature,
           list(precipitation ORDER BY observation_timestamp) FILTER (precipitation >= 0) AS totals
    FROM weather_readings GROUP BY ALL
)
SELECT station_id, hour_start, city, demand,
       if(len(totals) >= 2, totals[-1] > totals[1], NULL) AS wet, temperature
FROM demand
LEFT JOIN nearest_weather_station USING (station_id)
LEFT JOIN weather USING (weather_station_id, hour_start)
JOIN (SELECT station_id, city FROM newest_bike_readings) USING (station_id)
