-- Needs the tables `previous` (a checkpoint) and `run` (one row with `run_month`).
WITH pending AS (SELECT DISTINCT series, payment_no FROM previous WHERE kind IN ('carried', 'missing')),
paid AS (
    SELECT payment_no FROM claim_payments
    WHERE payment_no IS NOT NULL AND left(@day(finance_date)::VARCHAR, 7) = (SELECT run_month FROM run)
),
ledger AS (
    SELECT * FROM payment_ledger WHERE payment_no >= 0 AND left(issued_on::VARCHAR, 7) = (SELECT run_month FROM run)
),
bounds AS (
    SELECT series, previous.payment_no AS old_last,
        greatest(arg_max(ledger.payment_no, ledger.row_no), previous.payment_no) AS new_last
    FROM previous
    LEFT JOIN ledger ON ledger.payment_no // 1000000 = series AND ledger.payment_no <> previous.payment_no
    WHERE kind = 'last'
    GROUP BY series, previous.payment_no
),
expected AS (SELECT series, unnest(generate_series(old_last + 1, new_last)) AS payment_no FROM bounds)
SELECT series, 'last' AS kind, new_last AS payment_no FROM bounds
UNION ALL
SELECT series, 'first', old_last + 1 FROM bounds WHERE new_last > old_last
UNION ALL
SELECT series, 'carried', payment_no FROM pending WHERE payment_no NOT IN (FROM paid)
UNION ALL
SELECT series, 'missing', payment_no
FROM expected
WHERE (payment_no NOT IN (FROM paid) OR payment_no IN (SELECT payment_no FROM pending))
    AND payment_no NOT IN (
        SELECT payment_no FROM ledger GROUP BY payment_no HAVING bool_and(category IS NOT DISTINCT FROM 'RED ASISTENCIAL')
    )
