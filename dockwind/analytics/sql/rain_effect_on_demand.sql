-- uses: demand_hours
SELECT city, hour(hour_start + INTERVAL 8 HOUR)::INT AS local_hour,
       count(*) FILTER (wet) AS wet_hours, count(*) FILTER (NOT wet) AS dry_hours,
       avg(demand) FILTER (wet) AS wet_mean, avg(demand) FILTER (NOT wet) AS dry_mean,
       wet_mean / nullif(dry_mean, 0) AS wet_to_dry
FROM demand_hours
WHERE wet IS NOT NULL
GROUP BY city, local_hour
