-- uses: bike_raw=bike_raw_from_files, weather_raw=weather_raw_from_files
-- uses: bike_staged, weather_staged, all_staged, loaded_rows
WITH days AS (
    SELECT DISTINCT folder_day AS load_day FROM files WHERE kind IS NOT NULL
), held AS (
    SELECT landing_day AS load_day, kind || '_staging' AS table_name, station_id, instant
    FROM all_staged
    UNION ALL
    SELECT landing_day, 'dim_bike_stations', station_id::TEXT, NULL FROM bike_staged
    GROUP BY landing_day, station_id, station_name, district, address, latitude, longitude
    UNION ALL
    SELECT landing_day, 'dim_weather_stations', station_id, NULL FROM weather_staged
    GROUP BY landing_day, station_id, station_name, county_name, town_name, station_altitude,
             latitude, longitude
    UNION ALL
    SELECT load_day, if(kind = 'bike', 'fact_bike_status', 'fact_weather'), station_id, instant
    FROM loaded_rows JOIN days
      ON landing_day <= load_day AND load_day < coalesce(overwritten_on, 'infinity'::DATE)
), expected AS (
    SELECT load_day, unnest(['bike_staging', 'weather_staging', 'dim_bike_stations',
                             'dim_weather_stations', 'fact_bike_status',
                             'fact_weather']) AS table_name
    FROM days
)
SELECT load_day, table_name, count(held.load_day) AS row_count,
       count(DISTINCT station_id) AS station_count, max(instant) AS newest_at
FROM expected LEFT JOIN held USING (load_day, table_name)
GROUP BY ALL
