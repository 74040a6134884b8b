SELECT source_row_no AS row_no, kept.row_no AS sheet_row, claim_no, concept, movement_date::DATE AS movement_on, reserve
FROM @include(objections_working_copy) AS kept
