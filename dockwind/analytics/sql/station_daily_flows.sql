-- uses: steps
SELECT station_id, local_day, count(*) AS step_count, sum(fall)::BIGINT AS bikes_taken,
       sum(greatest(change, 0))::BIGINT AS bikes_returned, sum(change)::BIGINT AS net_change,
       first(hour(hour_start + INTERVAL 8 HOUR)::INT ORDER BY hour_fall DESC, hour_start)
           FILTER (hour_fall > 0) AS peak_hour
FROM (SELECT *, greatest(-change, 0) AS fall,
             sum(fall) OVER (PARTITION BY station_id, hour_start) AS hour_fall
      FROM steps)
GROUP BY ALL
