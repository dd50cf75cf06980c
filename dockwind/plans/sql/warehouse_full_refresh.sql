-- uses: files=files_from_logs, bike_raw=bike_raw_from_files, weather_raw=weather_raw_from_files
-- uses: all_staged
SELECT if(kind = 'bike', 'fact_bike_status', 'fact_weather') AS table_name,
       instant::DATE AS utc_day,
       count(*) AS row_count, count(DISTINCT station_id) AS station_count,
       min(instant) AS oldest_at, max(instant) AS newest_at, avg(measures[1]) AS measure_mean
FROM all_staged
GROUP BY ALL
