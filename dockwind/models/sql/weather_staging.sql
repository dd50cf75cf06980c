-- uses: weather_staged
SELECT * EXCLUDE (row_id, line_no, place, feed_id, landed_at, landing_day) FROM weather_staged
