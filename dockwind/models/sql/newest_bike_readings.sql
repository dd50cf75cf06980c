-- uses: bike_readings
SELECT * FROM bike_readings
QUALIFY api_request_at = max(api_request_at) OVER (PARTITION BY station_id)
