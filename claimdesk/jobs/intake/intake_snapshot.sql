SELECT source_row_no AS row_no, kept.row_no AS sheet_row, claim_no, case_no, assigned_date::DATE AS assigned_on, reserve
FROM @include(intake_working_copy) AS kept
