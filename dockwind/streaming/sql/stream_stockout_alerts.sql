-- uses: bike_staged
WITH accepted AS (
    SELECT station_id, api_request_at AS t,
           (is_active = '1' AND available_bikes = 0) IS TRUE AS is_empty
    FROM bike_staged
    WHERE station_id IS NOT NULL AND api_request_at IS NOT NULL
    QUALIFY (t <= max(t) OVER (PARTITION BY station_id ORDER BY landed_at, row_id, place
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
)
SELECT station_id, min(t) AS empty_since, list(t ORDER BY t)[3] AS raised_at,
       last(next_at ORDER BY t) AS cleared_at, count(*) AS empty_rows
FROM (SELECT *, sum((NOT is_empty)::INT) OVER w AS run, lead(t) OVER w AS next_at
      FROM accepted WINDOW w AS (PARTITION BY station_id ORDER BY t))
WHERE is_empty
GROUP BY station_id, run
HAVING count(*) >= 3
