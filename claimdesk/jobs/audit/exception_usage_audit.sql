WITH exceptions AS (
    SELECT list_name, entry, count(*) AS times_listed
    FROM rule_lists
    WHERE list_name IN ('x_ident', 'x_overdue', 'x_prescription') AND entry IS NOT NULL
    GROUP BY ALL
),
cases (list_name, entry, row_no, excused) AS (
    SELECT 'x_ident', case_no, row_no, payment_ident IS NULL FROM claim_payments
    UNION ALL
    SELECT 'x_overdue', case_no, row_no, @day(finance_date) - @day(notice_date) >= 731 FROM claim_payments
    UNION ALL
    SELECT 'x_prescription', case_no, row_no, concept = 'PRESCRIPCION' AND @day(movement_date) - @day(loss_date) <= 730
    FROM claim_objections
)
SELECT list_name, entry, times_listed, count(row_no) AS matching_rows, count(*) FILTER (excused) AS excused_rows,
    CASE WHEN excused_rows > 0 THEN 'used' WHEN matching_rows > 0 THEN 'unneeded' ELSE 'unknown' END AS status
FROM exceptions
LEFT JOIN cases USING (list_name, entry)
GROUP BY list_name, entry, times_listed
