WITH lines AS (
    SELECT file_name, line_no, [col_b, col_c, col_d, col_e, col_f, col_g, col_h] AS cells FROM invoice_report
)
SELECT body.file_name, body.line_no,
    body.cells[list_position(head.cells, 'id cuenta')] AS account_id,
    body.cells[list_position(head.cells, 'prefijo factura')] AS invoice_prefix,
    body.cells[list_position(head.cells, 'factura')] AS invoice_no,
    body.cells[list_position(head.cells, 'valor aprobado')] AS approved_text,
    body.cells[list_position(head.cells, 'Valor Liquidado')] AS settled_text
FROM lines AS body
LEFT JOIN lines AS head ON head.file_name = body.file_name AND head.line_no = 5
WHERE body.line_no > 5
