-- uses: all_raw, all_candidates
WITH classed AS (
    SELECT kind, feed_id, landing_day,
           CASE WHEN len(unreadable) > 0 THEN 'rejected'
                WHEN station_id IS NULL OR instant IS NULL THEN 'keyless'
                WHEN row_number() OVER (PARTITION BY kind, station_id, instant, len(unreadable)
                                        ORDER BY landed_at DESC, row_id DESC, place DESC) > 1
                    THEN 'superseded'
                ELSE 'reading' END AS fate
    FROM all_candidates
)
SELECT kind, feed_id, landing_day, raw_rows, count(fate) AS candidate_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'keyless') AS keyless_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'reading') AS reading_rows
FROM (SELECT kind, feed_id, landing_day, count(*) AS raw_rows FROM all_raw GROUP BY ALL)
LEFT JOIN classed USING (kind, feed_id, landing_day)
GROUP BY ALL
