-- uses: usable_readings
SELECT *, lag(api_request_at) OVER w AS previous_at, lag(available_bikes) OVER w AS bikes_before,
       available_bikes - bikes_before AS change
FROM usable_readings
WINDOW w AS (PARTITION BY station_id ORDER BY api_request_at)
QUALIFY previous_at >= api_request_at - INTERVAL 30 MINUTE
