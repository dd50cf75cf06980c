-- uses: fetches
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY attempt, fetch_id) AS turn
    FROM fetches WHERE attempt BETWEEN 1 AND 5
), successes AS (
    SELECT * FROM counted WHERE good QUALIFY turn = min(turn) OVER (PARTITION BY run_id)
), runs AS (
    SELECT run_id, min(feed_id) AS feed_id, count(*) FILTER (attempt BETWEEN 1 AND 5) AS tries
    FROM fetches GROUP BY run_id
)
SELECT run_id, runs.feed_id, fetch_id IS NOT NULL AS landed,
       coalesce(turn - 1, tries) AS failed_attempts, fetch_id,
       strftime(fetched_at + INTERVAL 8 HOUR, 'bike_raw/%Y/%m/%d/%Y%m%d_%H%M%S.json') AS file_path,
       strlen(body) AS body_bytes
FROM runs LEFT JOIN successes USING (run_id)
