SELECT row_no, 2025 AS run_year, case_no, @pesos(pairs.amount) AS amount, pay_key,
    @pesos(settled_text) AS settled,
    @pesos(approved_text) AS approved,
    approved - settled AS difference,
    @pesos(pairs.amount) = approved AS values_equal,
    case_in_batch + case_in_history AS case_count,
    key_in_batch + key_in_history AS key_count,
    translate(case_no, ',.', '') SIMILAR TO '[0-9]+' AS case_ok,
    coalesce(translate(pairs.amount, ',.', '') SIMILAR TO '[0-9]+', false) AS amount_ok,
    replace(regexp_extract_all(file_name, '\(([^)]*)\)', 1)[1], '-', '/') AS file_date
FROM @include(bill_repeat_counts) AS pairs
