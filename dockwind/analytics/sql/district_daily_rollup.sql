-- uses: usable_readings, newest_bike_readings
SELECT r.local_day, area_level, if(area_level <> 'all', n.city, NULL) AS city,
       if(area_level = 'district', n.district, NULL) AS district,
       count(DISTINCT station_id) AS station_count, count(*) AS reading_count,
       sum(r.available_bikes) / sum(r.total_docks) AS occupancy,
       avg((r.available_bikes = 0)::INT) AS empty_share, avg((r.empty_docks = 0)::INT) AS full_share
FROM usable_readings r JOIN newest_bike_readings n USING (station_id),
     (VALUES ('district'), ('city'), ('all')) levels(area_level)
GROUP BY ALL
