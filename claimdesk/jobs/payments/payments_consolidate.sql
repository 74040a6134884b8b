SELECT source_row_no AS row_no, kept.row_no AS sheet_row, sheet, claim_no, payment_no,
    finance_date::DATE AS finance_on, amount
FROM @include(payment_base) AS kept
