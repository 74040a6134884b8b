SELECT bill.*, case_no || ' ' || amount AS pay_key, invoice.* EXCLUDE (file_name, line_no)
FROM network_proposals AS bill
LEFT JOIN @include(invoice_report_load) AS invoice ON account_id = case_no
WHERE case_no IS NOT NULL
