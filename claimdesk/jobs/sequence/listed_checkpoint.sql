WITH numbers AS (
    SELECT list_name, TRY_CAST(entry AS BIGINT) AS payment_no, payment_no // 1000000 AS series
    FROM rule_lists
    WHERE entry SIMILAR TO '[0-9]{1,18}'
),
last_numbers AS (
    SELECT series, 'last' AS kind, max(payment_no) AS payment_no FROM numbers WHERE list_name = 'seq_last' GROUP BY series
)
SELECT * FROM last_numbers
UNION
SELECT series, 'carried', payment_no
FROM numbers
WHERE list_name = 'seq_pending' AND series IN (SELECT series FROM last_numbers)
