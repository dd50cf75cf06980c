-- uses: bike_fact_rows=loaded_bike_rows, fact_bike_status
SELECT * FROM fact_bike_status
