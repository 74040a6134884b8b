SELECT file_name, line_no,
    CASE WHEN translate(status, 'PROCESAD', 'procesad') LIKE '%procesado%' THEN 'processed' ELSE 'remaining' END
        AS destination,
    tax_id, status
FROM filing_rows
