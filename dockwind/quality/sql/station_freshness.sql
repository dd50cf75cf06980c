-- uses: bike_readings
SELECT station_id, local_day, count(*) AS reading_count, count(*) - count(lag) AS unknown_count,
       count(*) FILTER (lag > 1800) AS stale_count, count(*) FILTER (lag < 0) AS ahead_count,
       max(lag) AS max_lag_seconds, median(lag) AS median_lag_seconds
FROM (SELECT *, floor((epoch_us(api_request_at) - epoch_us(data_updated_at - INTERVAL 8 HOUR))
                      / 1e6)::BIGINT AS lag
      FROM bike_readings)
GROUP BY ALL
