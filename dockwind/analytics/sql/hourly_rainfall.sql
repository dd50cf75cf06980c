-- uses: weather_readings
WITH totals AS (
    SELECT DISTINCT station_id, local_day, hour_start,
           max(precipitation) OVER (PARTITION BY station_id, local_day ORDER BY hour_start)
               AS day_total_mm
    FROM weather_readings WHERE precipitation >= 0
), hours AS (
    SELECT station_id, hour_start, day_total_mm,
           day_total_mm - lag(day_total_mm, 1, 0)
               OVER (PARTITION BY station_id, local_day ORDER BY hour_start) AS rain_mm
    FROM totals
)
SELECT *, sum(rain_mm) OVER (w RANGE INTERVAL 2 HOUR PRECEDING) AS rain_3h_mm,
       sum(rain_mm) OVER (w RANGE INTERVAL 23 HOUR PRECEDING) AS rain_24h_mm
FROM hours
WINDOW w AS (PARTITION BY station_id ORDER BY hour_start)
