WITH judged AS (
    SELECT coalesce(line_name, '(none)') AS line_name,
        coalesce(left(@day(finance_date)::VARCHAR, 7), '(none)') AS finance_month,
        (case_no SIMILAR TO '[0-9]{4}@space[0-9]{2}@space[0-9]{3}@space[0-9]{6}') IS NOT TRUE AS wrong_case,
        NOT @listed(concept, concepts) AS wrong_concept,
        @money(amount) AS pesos
    FROM claim_payments
)
SELECT ['line_month', 'line', 'month', 'all'][grouping(line_name, finance_month) + 1] AS level,
    line_name, finance_month,
    count(*) AS row_count,
    count(*) FILTER (wrong_case) AS bad_case,
    count(*) FILTER (wrong_concept) AS bad_concept,
    count(*) FILTER (pesos IS NULL) AS bad_amount,
    count(*) FILTER (wrong_case OR wrong_concept OR pesos IS NULL) AS bad_rows,
    coalesce(sum(abs(pesos)) FILTER (wrong_case OR wrong_concept), 0) AS amount_at_risk,
    1 - bad_rows / row_count AS pass_rate
FROM judged
GROUP BY CUBE (line_name, finance_month)
HAVING count(*) > 0
