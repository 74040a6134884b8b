WITH pending AS (
    SELECT TRY_CAST(entry AS BIGINT) AS payment_no FROM rule_lists WHERE list_name = 'seq_pending' AND entry SIMILAR TO '[0-9]{1,18}'
),
paid AS (
    SELECT payment_no, count(*) AS payments
    FROM claim_payments
    WHERE payment_no IS NOT NULL AND @day(finance_date) BETWEEN '2024-11-01' AND '2024-11-30'
    GROUP BY payment_no
)
SELECT payment_no,
    CASE WHEN pending.payment_no IS NULL THEN 'new' WHEN payments IS NULL THEN 'open' ELSE 'settled' END AS status,
    coalesce(payments, 0) AS payment_rows
FROM pending
FULL JOIN paid USING (payment_no)
