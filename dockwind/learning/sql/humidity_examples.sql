-- uses: weather_readings
-- The readings whose humidity is to be predicted, with the mean of the days before the last.
WITH kept AS (
    SELECT *, local_day = max(local_day) OVER () AS is_test,
           CASE WHEN relative_humidity BETWEEN 0 AND 100 THEN relative_humidity END
               AS actual_humidity
    FROM weather_readings WHERE air_temperature IS NOT NULL
)
SELECT station_id, observation_timestamp, actual_humidity,
       (SELECT avg(actual_humidity) FROM kept WHERE NOT is_test) AS earlier_mean
FROM kept
WHERE is_test OR actual_humidity IS NULL
