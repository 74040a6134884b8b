SELECT * REPLACE (1 + row_number() OVER (ORDER BY row_no) AS row_no, @day(movement_date)::VARCHAR AS movement_date),
    row_no AS source_row_no
FROM claim_objections
WHERE @day(movement_date) BETWEEN '2024-01-01' AND '2024-10-31'
