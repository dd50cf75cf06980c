-- uses: usable_readings
WITH hours AS (
    SELECT station_id, hour(hour_start + INTERVAL 8 HOUR) AS local_hour,
           avg(available_bikes / total_docks) AS occupancy
    FROM usable_readings GROUP BY ALL
)
SELECT station_id, hours_observed, mean_occupancy,
       [coalesce(by_hour[h], mean_occupancy) FOR h IN range(24)] AS profile
FROM (SELECT station_id, count(*)::INT AS hours_observed, avg(occupancy) AS mean_occupancy,
             map_from_entries(list((local_hour, occupancy))) AS by_hour
      FROM hours GROUP BY ALL)
