-- uses: bike_staged
SELECT * EXCLUDE (row_id, place, feed_id, landed_at, landing_day, city) FROM bike_staged
