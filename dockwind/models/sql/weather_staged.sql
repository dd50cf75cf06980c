-- uses: weather_candidates
SELECT * EXCLUDE (unreadable) FROM weather_candidates WHERE len(unreadable) = 0
