SELECT file_name, line_no,
    coalesce(nullif(first_value(office) OVER sheet, ''), office) AS office,
    coalesce(nullif(first_value(batch_code) OVER sheet, ''), batch_code) AS batch_code
FROM filing_rows
WINDOW sheet AS (PARTITION BY file_name ORDER BY line_no)
