-- uses: all_candidates
SELECT * EXCLUDE (unreadable) FROM all_candidates WHERE len(unreadable) = 0
