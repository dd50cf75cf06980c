-- uses: all_staged, last_bike_dimension, last_weather_dimension
-- uses: newest_bike_readings, weather_readings
WITH areas(kind, station_id, city, area) AS (
    SELECT 'bike', station_id::TEXT, city, district FROM newest_bike_readings
    UNION ALL
    SELECT 'weather', station_id, NULL, county_name FROM weather_readings
    QUALIFY observation_timestamp = max(observation_timestamp) OVER (PARTITION BY station_id)
), listed(kind, station_id, known) AS (
    SELECT 'bike', station_id::TEXT, true FROM last_bike_dimension
    UNION SELECT 'weather', station_id, true FROM last_weather_dimension
)
SELECT if(kind = 'bike', 'fact_bike_status', 'fact_weather') AS table_name,
       instant::DATE AS utc_day,
       known IS TRUE AS in_dimension, city, area, count(DISTINCT station_id) AS station_count,
       count(*) AS row_count, avg(measures[1]) AS measure_mean
FROM all_staged LEFT JOIN areas USING (kind, station_id) LEFT JOIN listed USING (kind, station_id)
GROUP BY ALL
