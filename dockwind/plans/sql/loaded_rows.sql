-- uses: all_staged, high_marks
-- The rows that pass the newer-than filter, with the batch that overwrites them, if any.
WITH loaded AS (
    SELECT * FROM all_staged JOIN high_marks USING (kind, landing_day)
    WHERE high_mark IS NULL OR instant > high_mark
), touched AS (
    SELECT DISTINCT kind, landing_day, high_mark, instant::DATE AS utc_day FROM loaded
)
SELECT *, (SELECT min(t.landing_day) FROM touched t
           WHERE t.kind = l.kind AND t.landing_day > l.landing_day
             AND (t.high_mark IS NULL OR t.utc_day = l.instant::DATE)) AS overwritten_on
FROM loaded l
