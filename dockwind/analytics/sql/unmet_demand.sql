-- uses: usable_readings
WITH paired AS (
    SELECT station_id, api_request_at + INTERVAL 8 HOUR AS local_at,
           (epoch_us(api_request_at) - epoch_us(lag(api_request_at) OVER w)) / 1e6 AS span,
           lag(available_bikes) OVER w = 0 AS no_bike, lag(empty_docks) OVER w = 0 AS no_dock,
           lag(available_bikes) OVER w - available_bikes AS fall
    FROM usable_readings
    WINDOW w AS (PARTITION BY station_id ORDER BY api_request_at)
), sides AS (
    SELECT station_id, local_at, span, unnest([true, false]) AS renting,
           unnest([no_bike, no_dock]) AS blocked, greatest(unnest([fall, -fall]), 0) AS trips
    FROM paired WHERE span <= 1800
), rated AS (
    SELECT *, if(blocked, span, 0) AS blocked_for, if(blocked, span * coalesce(
        sum(trips) FILTER (NOT blocked) OVER hourly / sum(span) FILTER (NOT blocked) OVER hourly,
        sum(trips) FILTER (NOT blocked) OVER whole / sum(span) FILTER (NOT blocked) OVER whole
    ), 0) AS lost
    FROM sides
    WINDOW whole AS (PARTITION BY station_id, renting),
           hourly AS (PARTITION BY station_id, renting, hour(local_at))
)
SELECT station_id, local_at::DATE AS local_day,
       sum(blocked_for) FILTER (renting) AS empty_seconds,
       sum(lost) FILTER (renting) AS lost_rentals,
       sum(blocked_for) FILTER (NOT renting) AS full_seconds,
       sum(lost) FILTER (NOT renting) AS lost_returns
FROM rated GROUP BY ALL
