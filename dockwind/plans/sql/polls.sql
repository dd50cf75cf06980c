SELECT poll_id, feed_id, polled_at, body, document,
       CASE WHEN http_status = 200 AND regexp_full_match(sent_text,
                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)')
            THEN make_timestamp(epoch_us(try_cast(sent_text AS TIMESTAMPTZ))) END AS sent
FROM (SELECT * REPLACE (make_timestamp(epoch_us(polled_at)) AS polled_at),
             CASE WHEN regexp_matches(body, '^\s*\{') THEN try_cast(body AS JSON) END AS document,
             document ->> '$.cwaopendata.sent' AS sent_text
      FROM weather_polls)
