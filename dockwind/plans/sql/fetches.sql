SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
       CASE WHEN regexp_matches(body, '^\s*\{') THEN try_cast(body AS JSON) END AS document,
       coalesce(attempt BETWEEN 1 AND 5 AND http_status < 400 AND document IS NOT NULL, false)
           AS good
FROM bike_fetches
