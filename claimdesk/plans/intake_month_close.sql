WITH working_copy AS MATERIALIZED @include(intake_working_copy)
SELECT 'intake_snapshot' AS step, count(*) AS row_count FROM working_copy
UNION ALL
SELECT * FROM (
    WITH claim_intake AS (FROM working_copy)
    SELECT 'intake_cell_checks', count(*) FROM @include(intake_cell_checks)
    UNION ALL
    SELECT 'intake_cross_field_checks', count(*) FROM @include(intake_cross_field_checks)
    UNION ALL
    SELECT 'intake_credit_number_check', count(*) FROM @include(intake_credit_number_check)
    UNION ALL
    SELECT 'intake_holder_name_check', count(*) FROM @include(intake_holder_name_check)
    UNION ALL
    SELECT 'intake_conflicting_claim_rows', count(*) FROM @include(intake_conflicting_claim_rows)
    UNION ALL
    SELECT 'intake_duplicate_registers', count(*) FROM @include(intake_duplicate_registers)
    UNION ALL
    SELECT 'intake_prior_year_repeats', count(*) FROM @include(intake_prior_year_repeats)
    UNION ALL
    SELECT 'intake_snapshot_diff', count(*) FROM @include(intake_snapshot_diff)
    UNION ALL
    SELECT 'bank_claims_reconcile', count(*) FROM @include(bank_claims_reconcile)
    UNION ALL
    SELECT 'intake_totals_gate', count(*) FROM @include(intake_totals_gate)
)
