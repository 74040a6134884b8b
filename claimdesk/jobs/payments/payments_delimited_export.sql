WITH typed AS (
    SELECT *, (@money(amount) * 100)::BIGINT AS cents, round(@money(reserve))::BIGINT AS pesos FROM claim_payments
),
shown AS (
    SELECT *,
        CASE WHEN cents < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(cents) // 100), ',', '.')
            || ',' || lpad((abs(cents) % 100)::VARCHAR, 2, '0') AS local_amount
    FROM typed
)
SELECT row_no, nullif(claim_no, '') AS claim_no, nullif(coalesce(local_amount, amount), '') AS amount,
    nullif(coalesce(pesos::VARCHAR, reserve), '') AS reserve, nullif(remarks, '') AS remarks
FROM shown
