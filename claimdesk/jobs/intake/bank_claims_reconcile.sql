SELECT row_no, bank, sheet, claim_no, assigned_on, 'A' || row_no AS cell
FROM bank_claims
WHERE sheet IN ('RECLAMOS', 'DEUDORES', 'EMPLEADOS', 'TARJETAS')
    AND assigned_on BETWEEN '2024-01-01' AND '2024-06-30'
    AND claim_no SIMILAR TO '[0-9]+'
    AND NOT EXISTS (FROM claim_intake WHERE claim_intake.claim_no = bank_claims.claim_no)
