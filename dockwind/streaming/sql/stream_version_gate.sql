-- uses: polls
SELECT poll_id, feed_id, sent,
       max(sent) OVER (PARTITION BY feed_id ORDER BY polled_at, poll_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_version,
       CASE WHEN sent IS NULL THEN 'failed' WHEN sent < previous_version THEN 'older'
            WHEN sent = previous_version THEN 'repeated' ELSE 'stored' END AS outcome
FROM polls
