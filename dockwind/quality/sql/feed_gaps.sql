-- uses: all_raw
SELECT kind, feed_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       floor(gap_seconds / 600 + 0.5)::BIGINT - 1 AS missed_deliveries
FROM (SELECT kind, feed_id, landed_at AS gap_end,
             lag(landed_at) OVER (PARTITION BY kind, feed_id ORDER BY landed_at) AS gap_start
      FROM all_raw)
WHERE gap_end > gap_start + INTERVAL 15 MINUTE
