SELECT row_no, policy_no, holder_doc,
    first_value(holder_doc) OVER (PARTITION BY policy_no ORDER BY row_no) AS first_doc,
    min(row_no) OVER (PARTITION BY policy_no) AS first_row_no,
    'G' || row_no || ',Q' || row_no AS cells
FROM claim_payments
WHERE NOT @listed(policy_no, x_holder)
QUALIFY holder_doc IS DISTINCT FROM first_doc
