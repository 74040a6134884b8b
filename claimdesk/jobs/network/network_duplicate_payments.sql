WITH pairs AS @include(bill_repeat_counts)
SELECT 'ValidacionRadicadosDuplicados' AS rule, row_no, case_no AS checked,
    case_in_batch AS in_batch, case_in_history AS in_history
FROM pairs
WHERE case_in_batch + case_in_history > 1 AND NOT @listed(case_no, x_repeat_case)
UNION ALL
SELECT 'ValidacionKeyDuplicados', row_no, pay_key, key_in_batch, key_in_history
FROM pairs
WHERE key_in_batch + key_in_history > 1 AND NOT @listed(pay_key, x_repeat_key)
