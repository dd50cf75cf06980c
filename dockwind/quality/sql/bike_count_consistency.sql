-- uses: bike_readings
SELECT station_id, local_day, count(*) AS reading_count,
       count(*) FILTER (list_min(counts) < 0) AS negative_count,
       count(*) FILTER (list_count(counts) < 5) AS incomplete_count,
       count(*) FILTER (available_bikes + empty_docks > total_docks) AS over_capacity_count,
       count(*) FILTER (is_active = '1' AND available_bikes + empty_docks < total_docks)
           AS docks_missing_count,
       count(*) FILTER (electric_bikes + normal_bikes <> available_bikes) AS split_mismatch_count
FROM (SELECT *, [available_bikes, empty_docks, total_docks, electric_bikes, normal_bikes] AS counts
      FROM bike_readings)
GROUP BY ALL
