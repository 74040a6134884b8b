WITH working_copy AS MATERIALIZED @include(objections_working_copy)
SELECT 'objections_snapshot' AS step, count(*) AS row_count FROM working_copy
UNION ALL
SELECT * FROM (
    WITH claim_objections AS (FROM working_copy), claim_payments AS (FROM working_copy)
    SELECT 'objections_cell_checks', count(*) FROM @include(objections_cell_checks)
    UNION ALL
    SELECT 'objections_conditional_checks', count(*) FROM @include(objections_conditional_checks)
    UNION ALL
    SELECT 'objections_prescription_check', count(*) FROM @include(objections_prescription_check)
    UNION ALL
    SELECT 'objections_count_gate', count(*) FROM @include(objections_count_gate)
    UNION ALL
    SELECT 'payments_bank_check', count(*) FROM @include(payments_bank_check)
    UNION ALL
    SELECT 'coinsurance_terms_check', count(*) FROM @include(coinsurance_terms_check)
    UNION ALL
    SELECT 'coinsurance_value_checks', count(*) FROM @include(coinsurance_value_checks)
    UNION ALL
    SELECT 'payments_control_totals', count(*) FROM @include(payments_control_totals)
)
