WITH history AS (SELECT replace(pay_key, ' -', '') AS bill, count(*) AS entries FROM network_history GROUP BY bill),
proposals AS (SELECT case_no || ' ' || amount AS bill, file_name, row_no FROM network_proposals WHERE bill IS NOT NULL)
SELECT bill AS pay_key, count(*) AS proposed, count(DISTINCT file_name) AS files, coalesce(max(entries), 0) AS paid_before,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM proposals
LEFT JOIN history USING (bill)
GROUP BY bill
HAVING proposed + paid_before > 1
