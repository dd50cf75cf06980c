-- uses: weather_readings, targets=weather_positions, distances
WITH hourly AS (
    SELECT station_id AS other_id, hour_start, avg(air_temperature) AS degrees
    FROM weather_readings WHERE air_temperature IS NOT NULL GROUP BY ALL
), sources AS (
    SELECT *, 1 / greatest(distance_m, 1) ** 2 AS weight FROM distances WHERE distance_m <= 15000
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, other_id) <= 3
)
SELECT station_id, hour_start, count(*)::INT AS source_count, min(distance_m) AS nearest_m,
       sum(weight * degrees) / sum(weight) AS estimated_temp
FROM sources JOIN hourly USING (other_id)
GROUP BY ALL
