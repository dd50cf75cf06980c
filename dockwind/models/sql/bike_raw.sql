SELECT snapshot_id AS row_id, feed_id, make_timestamp(epoch_us(landed_at)) AS landed_at,
       (make_timestamp(epoch_us(landed_at)) + INTERVAL 8 HOUR)::DATE AS landing_day,
       updated_at, retval
FROM bike_snapshots
