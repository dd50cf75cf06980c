-- uses: bike_readings
SELECT *
FROM bike_readings
WHERE is_active = '1' AND total_docks > 0
  AND available_bikes BETWEEN 0 AND total_docks AND empty_docks BETWEEN 0 AND total_docks
