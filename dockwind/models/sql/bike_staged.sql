-- uses: bike_candidates
SELECT * EXCLUDE (unreadable) FROM bike_candidates WHERE len(unreadable) = 0
