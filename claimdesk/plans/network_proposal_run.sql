WITH steps (step, row_count) AS (
    SELECT 'network_earliest_case_year', count(*) FROM @include(network_earliest_case_year)
    UNION ALL
    SELECT 'invoice_report_load', count(*) FROM @include(invoice_report_load)
    UNION ALL
    SELECT 'network_cell_checks', count(*) FROM @include(network_cell_checks)
    UNION ALL
    SELECT 'network_key_checks', count(*) FROM @include(network_key_checks)
    UNION ALL
    SELECT 'network_invoice_reference_check', count(*) FROM @include(network_invoice_reference_check)
    UNION ALL
    SELECT 'network_policy_checks', count(*) FROM @include(network_policy_checks)
    UNION ALL
    SELECT 'network_value_reconcile', count(*) FROM @include(network_value_reconcile)
    UNION ALL
    SELECT 'network_value_findings', count(*) FROM @include(network_value_findings)
    UNION ALL
    SELECT 'network_duplicate_payments', count(*) FROM @include(network_duplicate_payments)
    UNION ALL
    SELECT 'network_history_append', count(*) FROM @include(network_history_append)
    UNION ALL
    SELECT 'network_results_accumulate', count(*) FROM @include(network_results_accumulate)
)
SELECT * FROM steps
