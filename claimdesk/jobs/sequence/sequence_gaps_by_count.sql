WITH previous AS @include(listed_checkpoint),
pending AS (SELECT series, payment_no FROM previous WHERE kind = 'carried'),
paid AS (
    SELECT payment_no // 1000000 AS series, payment_no, min(row_no) AS row_no
    FROM claim_payments
    WHERE payment_no >= 0 AND @day(finance_date) BETWEEN '2024-11-01' AND '2024-11-30'
    GROUP BY payment_no
),
fresh AS (SELECT * FROM paid ANTI JOIN pending USING (payment_no)),
bounds AS (
    SELECT series, previous.payment_no AS old_last, count(fresh.payment_no) AS numbers,
        arg_min(fresh.payment_no, row_no) AS first_no, arg_max(fresh.payment_no, row_no) AS last_no
    FROM previous
    LEFT JOIN fresh USING (series)
    WHERE kind = 'last'
    GROUP BY ALL
),
expected AS (SELECT series, unnest(generate_series(old_last + 1, old_last + numbers)) AS payment_no FROM bounds),
for_providers AS (
    SELECT payment_no FROM payment_ledger
    WHERE issued_on BETWEEN '2024-11-01' AND '2024-11-30'
    GROUP BY payment_no
    HAVING bool_and(category IS NOT DISTINCT FROM 'RED ASISTENCIAL')
)
SELECT series, 'last' AS kind, coalesce(last_no, old_last) AS payment_no FROM bounds
UNION ALL
SELECT series, 'first', first_no FROM bounds WHERE numbers > 0
UNION ALL
SELECT series, 'carried', payment_no FROM pending ANTI JOIN paid USING (payment_no)
UNION ALL
SELECT max(series), 'missing', payment_no
FROM expected ANTI JOIN fresh USING (series, payment_no) ANTI JOIN for_providers USING (payment_no)
GROUP BY payment_no
