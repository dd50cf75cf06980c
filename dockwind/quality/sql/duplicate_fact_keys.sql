-- uses: all_staged
SELECT kind, station_id, instant AS event_at, count(*) AS row_count,
       count(DISTINCT row_id) AS deliveries, count(DISTINCT measures) AS variants,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM all_staged
WHERE station_id IS NOT NULL AND instant IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
