-- uses: all_candidates
WITH classed AS (
    SELECT *, v.form = 'integer' AND regexp_full_match(v.raw, ' *[+-]?\d{1,18}(\.\d+)? *')
               AS is_decimal,
           bool_and(is_decimal) OVER (PARTITION BY kind, row_id, place) AS recovered
    FROM (SELECT kind, row_id, place, unnest(unreadable) AS v FROM all_candidates)
), decimals AS (
    SELECT *, split_part(v.raw, '.', 1)::BIGINT
              + if(split_part(v.raw, '.', 2) >= '5', if(v.raw LIKE '%-%', -1, 1), 0) AS whole
    FROM classed WHERE is_decimal
)
SELECT DISTINCT kind, row_id, place AS element_no, v.name AS column_name, v.raw AS raw_value,
       if(kind = 'weather', nullif(whole, -99), whole) AS rounded_value, recovered
FROM decimals
