-- uses: all_staged, high_marks, loaded_rows
WITH batches AS (
    SELECT kind, landing_day, high_mark, count(*) AS staged_rows,
           count(*) FILTER (high_mark IS NULL OR instant > high_mark) AS loaded_rows,
           count(*) FILTER (instant <= high_mark) AS skipped_old,
           count(*) FILTER (high_mark IS NOT NULL AND instant IS NULL) AS skipped_null
    FROM all_staged JOIN high_marks USING (kind, landing_day)
    GROUP BY ALL
)
SELECT b.*, count(*) FILTER (overwritten_on = b.landing_day) AS overwritten_rows,
       count(*) FILTER (overwritten_on IS NULL OR overwritten_on > b.landing_day) AS stored_rows
FROM batches b JOIN loaded_rows l ON l.kind = b.kind AND l.landing_day <= b.landing_day
GROUP BY ALL
