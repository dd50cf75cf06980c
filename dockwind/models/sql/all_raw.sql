-- uses: bike_raw, weather_raw
SELECT 'bike' AS kind, feed_id, landed_at, landing_day FROM bike_raw
UNION ALL
SELECT 'weather', feed_id, landed_at, landing_day FROM weather_raw
