SELECT * REPLACE (
        1 + row_number() OVER (ORDER BY sheet = 'OGDS', row_no) AS row_no,
        @day(assigned_date)::VARCHAR AS assigned_date
    ),
    row_no AS source_row_no
FROM claim_intake
WHERE sheet IN ('CASOS NUEVOS', 'OGDS') AND @day(assigned_date) BETWEEN '2024-01-01' AND '2024-12-30'
