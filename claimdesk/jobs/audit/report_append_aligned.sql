SELECT run_no, row_no, claim_no, kyc_case_no, phone, amount, concept, 'AN' || row_no AS cell
FROM (
    SELECT 1 AS run_no, row_no, claim_no, kyc_case_no, phone FROM claim_intake WHERE closing_note IS NOT NULL
    UNION ALL BY NAME
    SELECT 2 AS run_no, amount, row_no, claim_no FROM claim_payments WHERE closing_note IS NOT NULL
    UNION ALL BY NAME
    SELECT 3 AS run_no, row_no, concept FROM claim_objections WHERE closing_note IS NOT NULL
)
