-- uses: usable_readings
WITH states AS (
    SELECT station_id, api_request_at AS t,
           CASE WHEN available_bikes = 0 THEN 'empty' WHEN empty_docks = 0 THEN 'full'
                ELSE 'normal' END AS dock_state,
           lag(dock_state) OVER w = dock_state AND lag(t) OVER w >= t - INTERVAL 30 MINUTE
               AS goes_on,
           CASE WHEN lead(t) OVER w <= t + INTERVAL 30 MINUTE THEN lead(t) OVER w END AS next_at
    FROM usable_readings
    WINDOW w AS (PARTITION BY station_id ORDER BY api_request_at)
)
SELECT station_id, min(t) AS started_at, max(t) AS last_at, dock_state, count(*) AS reading_count,
       last(next_at ORDER BY t) AS ended_at
FROM (SELECT *, sum((goes_on IS NOT TRUE)::INT) OVER (PARTITION BY station_id ORDER BY t) AS run
      FROM states)
WHERE dock_state <> 'normal'
GROUP BY station_id, run, dock_state
