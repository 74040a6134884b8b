WITH bases AS (
    SELECT 'claim_intake' AS base, * FROM claim_intake
    UNION ALL BY NAME SELECT 'claim_payments' AS base, * FROM claim_payments
    UNION ALL BY NAME SELECT 'claim_objections' AS base, * FROM claim_objections
),
tests AS (
    SELECT base, row_no, unnest([1, 2, 3, 4, 5, 6]) AS rule_no, unnest(['A', 'AN', 'G', 'DG', 'AV', 'E']) AS letters,
        unnest([
            claim_no IS NOT NULL,
            closing_note IS NULL,
            length(policy_no) = 10,
            event_five IS NULL OR event_five IN ('SI', 'NO'),
            (coinsurer IS NULL) = (coinsurer_share IS NULL),
            c004 IS NULL
        ]) AS passes
    FROM bases
),
rules AS (
    SELECT base, unnest([1, 2, 3, 4, 5, 6, 7]) AS rule_no
    FROM (SELECT unnest(['claim_intake', 'claim_payments', 'claim_objections']) AS base)
)
SELECT base, rule_no,
    CASE WHEN rule_no = 7 THEN 'ERROR' WHEN count(row_no) > 0 THEN 'SUCCESS' ELSE 'INFO' END AS status,
    CASE WHEN rule_no < 7 THEN count(row_no) END AS findings,
    min(letters) || min(row_no) AS first_cell
FROM rules
LEFT JOIN (FROM tests WHERE passes IS NOT TRUE) USING (base, rule_no)
GROUP BY base, rule_no
