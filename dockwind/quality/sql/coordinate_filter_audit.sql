WITH records AS (
    SELECT stationid AS station_id,
           coalesce([c.CoordinateName FOR c IN geoinfo.Coordinates], []) AS names,
           len([n FOR n IN names IF n = 'WGS84']) AS matches,
           len([n FOR n IN names IF translate(trim(n, ' '), 'wgs', 'WGS') = 'WGS84'])
               AS loose_matches
    FROM weather_records
)
SELECT station_id, count(*) AS record_count, count(*) FILTER (len(names) = 0) AS no_list,
       count(*) FILTER (len(names) > 0 AND matches = 0) AS no_match,
       count(*) FILTER (matches = 1) AS one_match, count(*) FILTER (matches > 1) AS many_matches,
       count(*) FILTER (matches = 0 AND loose_matches > 0) AS near_misses,
       sum(matches)::BIGINT AS rows_out
FROM records
GROUP BY ALL
