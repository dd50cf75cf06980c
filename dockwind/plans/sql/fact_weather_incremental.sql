-- uses: weather_fact_rows=surviving_weather_rows, fact_weather
SELECT * FROM fact_weather
