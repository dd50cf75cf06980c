-- uses: weather_readings
WITH known AS (
    SELECT station_id, observation_timestamp AS t, air_temperature AS degrees
    FROM weather_readings WHERE air_temperature IS NOT NULL
)
SELECT g.station_id, observation_timestamp, b.t AS before_at, a.t AS after_at,
       CASE WHEN a.t <= b.t + INTERVAL 2 HOUR
            THEN b.degrees + (a.degrees - b.degrees)
                 * ((epoch_us(observation_timestamp) - epoch_us(b.t))
                     / (epoch_us(a.t) - epoch_us(b.t)))
       END AS filled_temp
FROM (SELECT * FROM weather_readings WHERE air_temperature IS NULL) g
ASOF LEFT JOIN known b ON b.station_id = g.station_id AND observation_timestamp > b.t
ASOF LEFT JOIN known a ON a.station_id = g.station_id AND observation_timestamp < a.t
