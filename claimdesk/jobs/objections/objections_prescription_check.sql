SELECT row_no, case_no, (@day(movement_date) - @day(loss_date))::INTEGER AS elapsed_days,
    elapsed_days / 365.25::DOUBLE AS elapsed_years, 'AB' || row_no || ',AS' || row_no AS cells
FROM claim_objections
WHERE concept = 'PRESCRIPCION' AND elapsed_days <= 730 AND NOT @listed(case_no, x_prescription)
