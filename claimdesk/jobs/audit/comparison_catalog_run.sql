WITH sheets AS (
    SELECT 'claim_intake' AS base, * FROM claim_intake
    UNION ALL BY NAME SELECT 'claim_payments' AS base, * FROM claim_payments
    UNION ALL BY NAME SELECT 'claim_objections' AS base, * FROM claim_objections
),
compared (base, rule_no, row_no, key, value, cells) AS (
    SELECT base, 1, row_no, case_no, claim_no, concat('C', row_no, ',A', row_no) FROM sheets
    UNION ALL
    SELECT base, 2, row_no, claim_no, policy_no, concat('A', row_no, ',G', row_no) FROM sheets
    WHERE NOT @listed(claim_no, x_claim)
    UNION ALL
    SELECT base, 3, row_no, policy_no, holder_doc, concat('G', row_no, ',Q', row_no) FROM sheets
    WHERE NOT EXISTS (FROM rule_lists WHERE list_name = 'x_holder' AND entry IS NOT DISTINCT FROM policy_no)
    UNION ALL
    SELECT base, 4, row_no, holder_doc, holder, concat('Q', row_no, ',P', row_no) FROM sheets
),
master (master_rule, master_key, master_value) AS (
    SELECT 3, policy_no, holder_doc FROM policy_master UNION SELECT 4, holder_doc, holder FROM policy_master
)
SELECT base, rule_no, row_no, expected, cells
FROM (
    SELECT *, first_value(value) OVER (PARTITION BY base, rule_no, key ORDER BY row_no) AS expected
    FROM compared WHERE rule_no <= 2
)
QUALIFY value IS DISTINCT FROM expected
    OR rule_no = 2 AND bool_or(value IS DISTINCT FROM expected) OVER (PARTITION BY base, rule_no, key)
UNION ALL
SELECT base, rule_no, row_no, min(master_value), cells
FROM compared LEFT JOIN master ON master_rule = rule_no AND master_key IS NOT DISTINCT FROM key
WHERE rule_no > 2 AND (value = master_value) IS NOT TRUE
GROUP BY ALL
