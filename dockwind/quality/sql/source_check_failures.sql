-- uses: source_values
SELECT table_name, row_id, element_no::INT AS element_no, column_name, test_name, raw_value,
       count(*) AS copies
FROM source_values
WHERE fails
GROUP BY ALL
