WITH cells AS (
    SELECT *
    FROM (SELECT * REPLACE (payment_no::VARCHAR AS payment_no) FROM claim_payments)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT column_name, position, letters,
    count(row_no) - count(text) AS null_rows,
    count(DISTINCT text) AS distinct_values,
    count(*) FILTER (text SIMILAR TO '[0-9]+') AS digit_rows,
    count(*) FILTER (regexp_matches(text, '^@space|@space$|@space{2}')) AS untidy_rows,
    min(length(text))::INTEGER AS min_length,
    max(length(text))::INTEGER AS max_length
FROM @include(base_cell_layout)
LEFT JOIN cells USING (column_name)
GROUP BY ALL
