-- uses: bike_staged
WITH steps AS (
    SELECT landing_day, lag(landing_day) OVER (ORDER BY landing_day) AS previous_day
    FROM (SELECT DISTINCT landing_day FROM bike_raw)
    QUALIFY previous_day IS NOT NULL
), dimensions AS (
    SELECT landing_day AS built_on, station_id,
           list(DISTINCT to_json((station_name, district, address, latitude + 0,
                     longitude + 0))::TEXT)
               AS combinations
    FROM bike_staged WHERE station_id IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT landing_day, station_id, previous_day,
           coalesce(any_value(combinations) FILTER (built_on = previous_day), []) AS earlier,
           coalesce(any_value(combinations) FILTER (built_on = landing_day), []) AS later
    FROM steps JOIN dimensions ON built_on IN (previous_day, landing_day)
    GROUP BY ALL
)
SELECT landing_day, station_id, previous_day,
       CASE WHEN earlier = [] THEN 'added' WHEN later = [] THEN 'removed'
            ELSE 'changed' END AS change_type,
       len(later) - len(list_intersect(earlier, later)) AS rows_added,
       len(earlier) - len(list_intersect(earlier, later)) AS rows_removed
FROM compared
WHERE list_sort(earlier) <> list_sort(later)
