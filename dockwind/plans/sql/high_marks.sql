-- uses: all_staged
-- Per batch, the greatest instant that the fact held before it.
SELECT kind, landing_day,
       max(max(instant)) OVER (PARTITION BY kind ORDER BY landing_day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
FROM all_staged
GROUP BY kind, landing_day
