-- uses: all_staged
SELECT kind, landing_day,
       list_sort(list(floor((epoch_us(landed_at) - epoch_us(instant)) / 1e6)::BIGINT)) AS sorted
FROM all_staged
WHERE instant IS NOT NULL
GROUP BY kind, ROLLUP (landing_day)
