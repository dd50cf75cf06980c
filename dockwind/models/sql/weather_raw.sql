SELECT record_id AS row_id, 1 AS line_no, feed_id, make_timestamp(epoch_us(landed_at)) AS landed_at,
       (make_timestamp(epoch_us(landed_at)) + INTERVAL 8 HOUR)::DATE AS landing_day,
       stationid, stationname, obstime, geoinfo, weatherelement AS w
FROM weather_records
