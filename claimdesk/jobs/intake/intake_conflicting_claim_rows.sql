WITH compared AS (
    SELECT row_no, claim_no, insured_doc,
        first_value(insured_doc) OVER (PARTITION BY claim_no ORDER BY row_no) AS first_doc,
        insured_doc IS DISTINCT FROM first_doc AS differs
    FROM claim_intake
    WHERE NOT @listed(claim_no, x_claim)
)
SELECT *, 'A' || row_no || ',S' || row_no AS cells
FROM compared
QUALIFY bool_or(differs) OVER (PARTITION BY claim_no)
