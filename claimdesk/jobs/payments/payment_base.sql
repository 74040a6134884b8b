SELECT * REPLACE (
        1 + row_number() OVER (ORDER BY list_position(['DESEMPLEO', 'OTROS RAMOS', 'OGDS'], sheet), row_no) AS row_no,
        @day(finance_date)::VARCHAR AS finance_date
    ),
    row_no AS source_row_no
FROM claim_payments
WHERE (sheet = 'DESEMPLEO' AND filed_date IS NOT NULL OR sheet IN ('OTROS RAMOS', 'OGDS') AND claim_no IS NOT NULL)
    AND @day(finance_date) BETWEEN '2024-01-01' AND '2024-11-29'
