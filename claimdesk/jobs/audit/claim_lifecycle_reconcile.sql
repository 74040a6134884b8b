WITH registered AS (
    SELECT claim_no, count(*) AS entries, sum(@money(reserve)) AS pesos
    FROM (
        SELECT claim_no, reserve FROM claim_intake
        UNION ALL
        SELECT claim_no, reserve FROM claim_archive ANTI JOIN claim_intake USING (claim_no) WHERE book = 'intake_2023_12'
    )
    GROUP BY claim_no
),
payments AS (SELECT claim_no, count(*) AS entries, sum(@money(amount)) AS pesos FROM claim_payments GROUP BY claim_no),
objections AS (SELECT claim_no, count(*) AS entries FROM claim_objections GROUP BY claim_no)
SELECT claim_no,
    coalesce(registered.entries, 0) AS registered_rows,
    coalesce(payments.entries, 0) AS payment_rows,
    coalesce(objections.entries, 0) AS objection_rows,
    coalesce(registered.pesos, 0) AS reserved,
    coalesce(payments.pesos, 0) AS paid,
    CASE
        WHEN registered_rows = 0 THEN 'unregistered'
        WHEN payment_rows > 0 AND objection_rows > 0 THEN 'paid_and_objected'
        WHEN payment_rows > 0 AND paid > reserved THEN 'overpaid'
        WHEN payment_rows > 0 THEN 'paid'
        WHEN objection_rows > 0 THEN 'objected'
        ELSE 'open'
    END AS status
FROM registered
FULL JOIN payments USING (claim_no)
FULL JOIN objections USING (claim_no)
WHERE claim_no IS NOT NULL
