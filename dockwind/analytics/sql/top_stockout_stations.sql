-- uses: usable_readings, newest_bike_readings
WITH held AS (
    SELECT station_id, available_bikes,
           least(1800000000, epoch_us(lead(api_request_at, 1, api_request_at) OVER w)
                             - epoch_us(api_request_at)) AS micros
    FROM usable_readings
    WINDOW w AS (PARTITION BY station_id ORDER BY api_request_at)
), totals AS (
    SELECT station_id,
           (sum(micros) FILTER (available_bikes = 0) // 1000000)::BIGINT AS empty_seconds,
           (sum(micros) // 1000000)::BIGINT AS observed_seconds
    FROM held GROUP BY ALL HAVING empty_seconds > 0
)
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY empty_seconds DESC, station_id)::INT
           AS city_rank,
       station_id, station_name, empty_seconds, observed_seconds,
       empty_seconds / observed_seconds AS empty_share
FROM totals JOIN newest_bike_readings USING (station_id)
QUALIFY city_rank <= 10
