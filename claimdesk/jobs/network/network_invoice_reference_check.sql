SELECT row_no, case_no, remarks, concat(invoice_prefix, invoice_no) AS expected_text, 'BK' || row_no AS cell
FROM @include(bills_with_invoices)
WHERE remarks IS DISTINCT FROM expected_text AND NOT @listed(case_no, x_net_case)
