-- uses: weather_readings
WITH offers AS (
    SELECT county_name, station_id, unnest(['high', 'low', 'gust', 'wind']) AS extreme_type,
           unnest([daily_high_temp, daily_low_temp, peak_gust_speed, max_10min_avg_wind_speed])
               AS extreme_value,
           unnest([daily_high_temp_at, daily_low_temp_at, gust_occurred_at, max_10min_avg_wind_at])
               AS occurred_at
    FROM weather_readings
)
SELECT county_name, (occurred_at + INTERVAL 8 HOUR)::DATE AS local_day, extreme_type, extreme_value,
       occurred_at, station_id, count(DISTINCT station_id) OVER contest AS station_count
FROM offers
WHERE extreme_value IS NOT NULL AND occurred_at IS NOT NULL
WINDOW contest AS (PARTITION BY county_name, (occurred_at + INTERVAL 8 HOUR)::DATE, extreme_type)
QUALIFY row_number() OVER (contest ORDER BY if(extreme_type = 'low', 1, -1) * extreme_value,
                           occurred_at, station_id) = 1
