-- uses: usable_readings
SELECT station_id, hour_start, count(*) AS reading_count, min(available_bikes) AS min_bikes,
       max(available_bikes) AS max_bikes, avg(available_bikes) AS mean_bikes,
       arg_max(available_bikes, api_request_at) AS closing_bikes,
       avg(available_bikes / total_docks) AS mean_occupancy,
       avg((available_bikes = 0)::INT) AS empty_share, avg((empty_docks = 0)::INT) AS full_share,
       avg(electric_bikes) AS mean_electric_bikes
FROM usable_readings
GROUP BY ALL
