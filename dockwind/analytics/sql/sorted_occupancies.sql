-- uses: usable_readings
SELECT city, isodow(local_day) >= 6 AS is_weekend, hour(hour_start + INTERVAL 8 HOUR) AS local_hour,
       list_sort(list(available_bikes / total_docks)) AS sorted
FROM usable_readings
GROUP BY ALL
