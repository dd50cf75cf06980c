-- uses: weather_landing, bike_landing
SELECT poll_id AS file_id, feed_id, NULL::TEXT AS file_path, polled_at AS landed_at,
       (polled_at + INTERVAL 8 HOUR)::DATE AS folder_day, 'weather' AS kind, document
FROM polls SEMI JOIN weather_landing USING (poll_id)
UNION ALL
SELECT fetch_id, feed_id, NULL, fetched_at, (fetched_at + INTERVAL 8 HOUR)::DATE, 'bike', document
FROM fetches SEMI JOIN bike_landing USING (fetch_id)
