-- uses: bike_fact_rows=surviving_bike_rows, fact_bike_status
SELECT * FROM fact_bike_status
