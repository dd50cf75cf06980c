-- uses: all_raw, all_staged
SELECT d.kind, d.landing_day, station_id, count(*) AS orphan_rows,
       max(s.landing_day) AS last_seen_day
FROM (SELECT DISTINCT kind, landing_day FROM all_raw) d
JOIN all_staged s ON s.kind = d.kind AND s.landing_day <= d.landing_day
WHERE station_id IS NOT NULL
GROUP BY d.kind, d.landing_day, station_id
HAVING last_seen_day < d.landing_day
