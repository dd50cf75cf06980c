-- uses: bike_raw
-- Every entry, typed as far as possible, with the list of its `unreadable` values.
SELECT row_id, place, feed_id, landed_at, landing_day,
       try_cast(e.sno AS BIGINT) AS station_id, e.sna AS station_name, e.sarea AS district,
       try_cast(e.lat AS DOUBLE) AS latitude, try_cast(e.lng AS DOUBLE) AS longitude,
       make_timestamp(epoch_us(try_cast(updated_at AS TIMESTAMPTZ))) AS api_request_at,
       try_strptime(e.mday, '%Y%m%d%H%M%S') AS data_updated_at,
       try_cast(e.sbi AS BIGINT) AS available_bikes, try_cast(e.bemp AS BIGINT) AS empty_docks,
       try_cast(e.tot AS BIGINT) AS total_docks, e.ar AS address, e.act AS is_active,
       try_cast(e.sbi_detail.eyb AS BIGINT) AS electric_bikes,
       try_cast(e.sbi_detail.yb2 AS BIGINT) AS normal_bikes, e.scity AS city,
       list_filter([
           ('station_id', 'sno', 'integer', e.sno),
           ('available_bikes', 'sbi', 'integer', e.sbi),
           ('empty_docks', 'bemp', 'integer', e.bemp),
           ('total_docks', 'tot', 'integer', e.tot),
           ('electric_bikes', 'eyb', 'integer', e.sbi_detail.eyb),
           ('normal_bikes', 'yb2', 'integer', e.sbi_detail.yb2),
           ('latitude', 'lat', 'number', e.lat),
           ('longitude', 'lng', 'number', e.lng),
           ('data_updated_at', 'mday', 'civil', e.mday),
           ('api_request_at', 'updated_at', 'instant', updated_at)
       ]::STRUCT(name TEXT, field TEXT, form TEXT, raw TEXT)[], lambda v: v.raw IS NOT NULL AND NOT
           CASE v.form
               WHEN 'integer' THEN regexp_full_match(v.raw, ' *[+-]?\d{1,18} *')
               WHEN 'number' THEN regexp_full_match(v.raw, ' *[+-]?\d{1,18}(\.\d+)? *')
               WHEN 'civil' THEN regexp_full_match(v.raw, '\d{8}([01]\d|2[0-3])[0-5]\d[0-5]\d')
                   AND try_strptime(v.raw, '%Y%m%d%H%M%S') IS NOT NULL
               ELSE regexp_full_match(v.raw,
                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)')
                   AND try_cast(v.raw AS TIMESTAMPTZ) IS NOT NULL
           END) AS unreadable
FROM (SELECT * EXCLUDE (retval), unnest(retval) AS e, generate_subscripts(retval, 1)::INT AS place
      FROM bike_raw)
