WITH working_copy AS MATERIALIZED @include(payment_base)
SELECT 'payments_consolidate' AS step, count(*) AS row_count FROM working_copy
UNION ALL
SELECT * FROM (
    WITH claim_payments AS (FROM working_copy)
    SELECT 'payments_type_checks', count(*) FROM @include(payments_type_checks)
    UNION ALL
    SELECT 'payments_format_checks', count(*) FROM @include(payments_format_checks)
    UNION ALL
    SELECT 'payments_list_checks', count(*) FROM @include(payments_list_checks)
    UNION ALL
    SELECT 'payments_conditional_checks', count(*) FROM @include(payments_conditional_checks)
    UNION ALL
    SELECT 'payments_bank_check', count(*) FROM @include(payments_bank_check)
    UNION ALL
    SELECT 'payments_date_checks', count(*) FROM @include(payments_date_checks)
    UNION ALL
    SELECT 'payments_overdue_notice', count(*) FROM @include(payments_overdue_notice)
    UNION ALL
    SELECT 'coinsurance_terms_check', count(*) FROM @include(coinsurance_terms_check)
    UNION ALL
    SELECT 'coinsurance_value_checks', count(*) FROM @include(coinsurance_value_checks)
    UNION ALL
    SELECT 'payments_control_totals', count(*) FROM @include(payments_control_totals)
    UNION ALL
    SELECT 'payments_sequence_gaps', count(*) FROM @include(payments_sequence_gaps)
    UNION ALL
    SELECT 'payments_month_pivots', count(*) FROM @include(payments_month_pivots)
    UNION ALL
    SELECT 'payments_share_totals', count(*) FROM @include(payments_share_totals)
)
