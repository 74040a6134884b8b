WITH banks AS (
    SELECT DISTINCT entry, paired FROM rule_lists WHERE list_name = 'banks' AND paired IS NOT NULL
)
SELECT row_no, bank_code, bank_name, paired AS listed_name, 'BM' || row_no AS cell
FROM claim_payments
LEFT JOIN banks ON entry = bank_code
WHERE (bank_name = paired) IS NOT TRUE AND NOT @listed(bank_code, x_bank)
