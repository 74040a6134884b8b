WITH pairs AS (
    SELECT *, CASE WHEN regexp_matches(case_no, '^[0-9]{4}') THEN left(case_no, 4)::INTEGER END AS case_year
    FROM @include(bills_with_invoices)
)
SELECT *,
    count(*) OVER (PARTITION BY case_no) AS case_in_batch,
    CASE WHEN pay_key IS NOT NULL THEN count(*) OVER (PARTITION BY pay_key) END AS key_in_batch,
    (
        SELECT count(*) FROM network_history AS paid
        WHERE replace(paid.case_no, ' -', '') = pairs.case_no AND case_year < 2025 AND paid_year BETWEEN case_year AND 2025
    ) AS case_in_history,
    (
        SELECT count(*) FROM network_history AS paid
        WHERE replace(paid.pay_key, ' -', '') = pairs.pay_key AND case_year < 2025 AND paid_year BETWEEN case_year AND 2025
    ) AS key_in_history
FROM pairs
