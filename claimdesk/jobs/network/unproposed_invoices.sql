WITH lines AS (
    SELECT nullif(regexp_replace(account_id, '^@space+|@space+$', '', 'g'), '') AS account, invoice_no, approved_text
    FROM @include(invoice_report_load)
),
known AS (
    SELECT regexp_replace(case_no, '^@space+|@space+$', '', 'g') AS account
    FROM (SELECT case_no FROM network_proposals UNION ALL SELECT replace(case_no, ' -', '') FROM network_history)
)
SELECT account AS account_id, count(*) AS invoice_lines, sum(@pesos(approved_text))::DECIMAL(38, 0) AS approved,
    if(account SIMILAR TO '[0-9]+', 'unproposed', 'unreadable_account') AS reason
FROM lines ANTI JOIN known USING (account)
WHERE account IS NOT NULL OR invoice_no IS NOT NULL
GROUP BY account
