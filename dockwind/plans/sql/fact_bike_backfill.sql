-- uses: bike_staged, high_marks
SELECT api_request_at::DATE AS utc_day, station_id,
       count(*) FILTER (high_mark IS NULL OR api_request_at > high_mark) AS rows_before,
       count(*) AS rows_after, sum(available_bikes)::BIGINT AS bikes_after,
       bool_or(rows_after > rows_before) OVER (PARTITION BY utc_day) AS day_rebuilt
FROM bike_staged JOIN high_marks USING (landing_day)
WHERE kind = 'bike' AND api_request_at IS NOT NULL
GROUP BY utc_day, station_id
