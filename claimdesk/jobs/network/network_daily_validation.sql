WITH named AS (
    SELECT *, regexp_extract_all(file_name, '\(([^)]*)\)', 1)[1] AS bracket, replace(bracket, '-', '/') AS file_date
    FROM @include(bills_with_invoices)
),
pairs AS (
    SELECT *, @day(file_date) AS version_date, TRY_CAST(regexp_extract(case_no, '^[0-9]{4}') AS INT) AS case_year
    FROM named
    WHERE bracket LIKE '__-__-____' AND version_date IS NOT NULL
),
paid (paid_on, paid_year, paid_case, paid_key) AS (
    SELECT DATE '-infinity', paid_year, replace(case_no, ' -', ''), replace(pay_key, ' -', '') FROM network_history
    UNION ALL SELECT version_date, 2025, replace(case_no, ' -', ''), replace(pay_key, ' -', '') FROM pairs
)
SELECT version_date, row_no, 2025 AS run_year, case_no, @pesos(pairs.amount) AS amount, pay_key,
    @pesos(settled_text) AS settled,
    @pesos(approved_text) AS approved,
    approved - settled AS difference,
    @pesos(pairs.amount) = approved AS values_equal,
    count(*) OVER (PARTITION BY version_date, case_no) + (
        SELECT count(*) FROM paid
        WHERE paid_case = case_no AND paid_on < version_date AND case_year < 2025 AND paid_year BETWEEN case_year AND 2025
    ) AS case_count,
    nullif(count(pay_key) OVER (PARTITION BY version_date, pay_key), 0) + (
        SELECT count(*) FROM paid
        WHERE paid_key = pay_key AND paid_on < version_date AND case_year < 2025 AND paid_year BETWEEN case_year AND 2025
    ) AS key_count,
    translate(case_no, ',.', '') SIMILAR TO '[0-9]+' AS case_ok,
    coalesce(translate(pairs.amount, ',.', '') SIMILAR TO '[0-9]+', false) AS amount_ok,
    file_date
FROM pairs
