-- uses: bike_readings
WITH marked AS (
    SELECT *, (station_name, district, address, latitude, longitude) AS attributes,
           attributes IS DISTINCT FROM
               lag(attributes) OVER (PARTITION BY station_id ORDER BY api_request_at) AS differs
    FROM bike_readings
), numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY station_id ORDER BY api_request_at)::INT
               AS version_no
    FROM marked
)
SELECT station_id, version_no, station_name, district, address, latitude, longitude,
       min(api_request_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS reading_count
FROM numbered
GROUP BY station_id, version_no, station_name, district, address, latitude, longitude
