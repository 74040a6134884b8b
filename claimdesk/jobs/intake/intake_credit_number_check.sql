WITH trimmed AS (
    SELECT *, regexp_replace(credit_no, '^@space+|@space+$', '', 'g') AS number FROM claim_intake
),
judged AS (
    SELECT row_no, 'CU' || row_no AS cell, credit_no,
        CASE
            WHEN number IS NULL THEN
                CASE WHEN @listed(holder, credit_required) AND NOT @listed(policy_no, x_credit) THEN 'missing' END
            WHEN number = '' THEN 'empty'
            WHEN number SIMILAR TO '[0-9]+' THEN NULL
            WHEN number SIMILAR TO '[\p{L}0-9]+' THEN CASE WHEN NOT @listed(holder, credit_alnum) THEN 'letters' END
            ELSE 'characters'
        END AS reason
    FROM trimmed
)
SELECT * FROM judged WHERE reason IS NOT NULL
