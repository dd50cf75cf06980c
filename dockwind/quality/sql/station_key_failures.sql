-- uses: weather_staged, last_bike_dimension, last_weather_dimension
SELECT 'dim_bike_stations' AS model_name, 'unique' AS test_name, station_id::TEXT AS station_id,
       count(*) AS row_count
FROM last_bike_dimension GROUP BY ALL HAVING count(station_id) > 1
UNION ALL
SELECT 'dim_weather_stations', 'unique', station_id, count(*)
FROM last_weather_dimension GROUP BY ALL HAVING count(station_id) > 1
UNION ALL
SELECT 'fact_weather', 'relationships', station_id, count(*)
FROM weather_staged ANTI JOIN last_weather_dimension USING (station_id)
WHERE station_id IS NOT NULL
GROUP BY ALL
