WITH issued AS (
    SELECT payment_no, min(issued_on) AS issued_on, count(*) AS entries,
        bool_and(category IS NOT DISTINCT FROM 'RED ASISTENCIAL') AS for_provider
    FROM payment_ledger
    GROUP BY payment_no
),
paid AS (SELECT payment_no, min(@day(finance_date)) AS paid_on, count(*) AS entries FROM claim_payments GROUP BY payment_no)
SELECT payment_no,
    CASE
        WHEN issued.entries IS NULL THEN 'unlisted'
        WHEN paid.entries IS NULL AND NOT for_provider THEN 'unpaid'
        WHEN paid_on - issued_on > 30 THEN 'late'
    END AS status,
    issued_on, paid_on, coalesce(issued.entries, 0) AS ledger_rows, coalesce(paid.entries, 0) AS payment_rows
FROM issued
FULL JOIN paid USING (payment_no)
WHERE payment_no IS NOT NULL AND status IS NOT NULL
