-- uses: polls, fetches
SELECT v.feed_id, sent, fetch_id, fetched_at,
       (epoch_us(fetched_at) - epoch_us(sent)) // 1000000 AS delay_seconds
FROM (SELECT DISTINCT feed_id, sent FROM polls WHERE sent IS NOT NULL) v
LEFT JOIN (SELECT * FROM fetches WHERE good) f
  ON f.feed_id = v.feed_id AND fetched_at >= sent AND fetched_at < sent + INTERVAL 10 MINUTE
