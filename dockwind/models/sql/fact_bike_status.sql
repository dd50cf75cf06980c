-- uses: bike_fact_rows=bike_staged
-- The fact without its surrogate key.
SELECT station_id AS station_id_key, api_request_at, data_updated_at, available_bikes, empty_docks,
       total_docks, electric_bikes, normal_bikes, is_active
FROM bike_fact_rows
