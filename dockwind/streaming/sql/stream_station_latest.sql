-- uses: bike_readings
SELECT station_id, row_id AS snapshot_id, api_request_at, station_name, city, available_bikes,
       empty_docks, total_docks, electric_bikes, is_active,
       min(api_request_at) OVER (PARTITION BY station_id) AS first_seen_at
FROM bike_readings
QUALIFY api_request_at = max(api_request_at) OVER (PARTITION BY station_id)
