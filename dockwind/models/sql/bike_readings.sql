-- uses: bike_staged
SELECT *, (api_request_at + INTERVAL 8 HOUR)::DATE AS local_day,
       date_trunc('hour', api_request_at) AS hour_start
FROM bike_staged
WHERE station_id IS NOT NULL AND api_request_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, api_request_at
                           ORDER BY landed_at DESC, row_id DESC, place DESC) = 1
