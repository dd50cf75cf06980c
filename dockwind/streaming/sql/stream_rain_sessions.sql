-- uses: weather_staged
WITH rainy AS (
    SELECT station_id, t,
           (lag(t) OVER (PARTITION BY station_id ORDER BY t) >= t - INTERVAL 30 MINUTE) IS NOT TRUE
               AS starts
    FROM (SELECT DISTINCT station_id, observation_timestamp AS t FROM weather_staged
          WHERE weather_description LIKE '%雨%' AND station_id IS NOT NULL AND t IS NOT NULL)
)
SELECT station_id, min(t) AS started_at, max(t) AS last_at, count(*) AS observation_count
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY station_id ORDER BY t) AS spell FROM rainy)
GROUP BY station_id, spell
