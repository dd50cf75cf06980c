-- uses: weather_readings
SELECT county_name,
       if(wind_speed < 0.5, 'calm', ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N']
                                    [floor((wind_direction + 22.5) / 45)::BIGINT + 1]) AS sector,
       CASE WHEN wind_speed < 0.5 THEN 'calm' WHEN wind_speed < 3 THEN 'light'
            WHEN wind_speed < 8 THEN 'moderate' ELSE 'strong' END AS speed_class,
       count(*) AS reading_count, avg(wind_speed) AS mean_speed,
       count(*) / sum(count(*)) OVER (PARTITION BY county_name) AS county_share
FROM weather_readings
WHERE wind_speed >= 0 AND (wind_speed < 0.5 OR wind_direction BETWEEN 0 AND 360)
GROUP BY county_name, sector, speed_class
