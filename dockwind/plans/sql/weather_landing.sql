-- uses: polls
SELECT poll_id, feed_id, sent,
       strftime(polled_at + INTERVAL 8 HOUR, 'weather_raw/%Y/%m/%d/%Y%m%d_%H%M%S.json')
           AS file_path,
       strlen(body) AS body_bytes
FROM polls p
WHERE sent IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM polls q
    WHERE q.feed_id = p.feed_id AND (q.polled_at, q.poll_id) < (p.polled_at, p.poll_id)
      AND q.sent >= p.sent)
