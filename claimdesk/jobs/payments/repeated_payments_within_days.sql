WITH usable AS (
    SELECT row_no, insured_doc, cover, @money(amount) AS pesos, @day(finance_date) AS paid_on, payment_no
    FROM claim_payments
    WHERE insured_doc IS NOT NULL AND cover IS NOT NULL AND paid_on IS NOT NULL AND pesos > 0
)
SELECT later.row_no, earlier.row_no AS previous_row_no, (later.paid_on - earlier.paid_on)::INTEGER AS days_since,
    count(*) OVER (PARTITION BY later.row_no) AS earlier_rows,
    coalesce(later.payment_no = earlier.payment_no, false) AS same_voucher
FROM usable AS later
JOIN usable AS earlier USING (insured_doc, cover, pesos)
WHERE later.paid_on - earlier.paid_on BETWEEN 0 AND 30
    AND (earlier.paid_on < later.paid_on OR earlier.row_no < later.row_no)
QUALIFY row_number() OVER (PARTITION BY later.row_no ORDER BY earlier.paid_on DESC, earlier.row_no DESC) = 1
