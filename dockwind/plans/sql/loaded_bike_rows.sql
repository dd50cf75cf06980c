-- uses: bike_staged, high_marks
-- The rows that pass the newer-than filter, from the last batch that replaced the whole fact.
SELECT s.*
FROM bike_staged s JOIN high_marks USING (landing_day)
WHERE kind = 'bike' AND (high_mark IS NULL OR api_request_at > high_mark)
  AND landing_day >= (SELECT max(landing_day) FROM high_marks
                      WHERE kind = 'bike' AND high_mark IS NULL)
