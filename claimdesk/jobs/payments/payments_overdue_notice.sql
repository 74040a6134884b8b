SELECT row_no, case_no, (@day(finance_date) - @day(notice_date))::INTEGER AS elapsed_days,
    elapsed_days / 365.25::DOUBLE AS elapsed_years, 'V' || row_no || ',BU' || row_no AS cells
FROM claim_payments
WHERE elapsed_days >= 731 AND NOT @listed(case_no, x_overdue)
