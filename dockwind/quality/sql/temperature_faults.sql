-- uses: weather_readings
WITH series AS (
    SELECT station_id, observation_timestamp AS t, air_temperature,
           CASE WHEN lag(t) OVER w >= t - INTERVAL 30 MINUTE THEN lag(air_temperature) OVER w END
               AS earlier,
           CASE WHEN lead(t) OVER w <= t + INTERVAL 30 MINUTE THEN lead(air_temperature) OVER w END
               AS later
    FROM weather_readings WHERE air_temperature IS NOT NULL
    WINDOW w AS (PARTITION BY station_id ORDER BY observation_timestamp)
)
SELECT station_id, 'spike' AS fault_type, t AS started_at, t AS ended_at,
       1::BIGINT AS reading_count, air_temperature
FROM series
WHERE (round(air_temperature - earlier, 6) > 5 AND round(air_temperature - later, 6) > 5)
   OR (round(earlier - air_temperature, 6) > 5 AND round(later - air_temperature, 6) > 5)
UNION ALL
SELECT station_id, 'flatline', min(t), max(t), count(*), air_temperature
FROM (SELECT *, sum((earlier IS DISTINCT FROM air_temperature)::INT)
                    OVER (PARTITION BY station_id ORDER BY t) AS run
      FROM series)
GROUP BY station_id, run, air_temperature
HAVING max(t) >= min(t) + INTERVAL 3 HOUR
