WITH tests (rule, row_no, letters, passes) AS (
    SELECT 'ObligatorioDesempleo', row_no, ['M', 'CV'],
        CASE WHEN @listed(holder, proof_holders) THEN jobless_proof IN ('SI', 'NO') ELSE jobless_proof IS NULL END
    FROM claim_payments
    UNION ALL
    SELECT 'CheckBeneficiarioSarlaf', row_no, ['CH', 'CI'],
        CASE WHEN kyc_form = 'SI' THEN kyc_filled = 'X' ELSE kyc_filled IS NULL END
    FROM claim_payments
    UNION ALL
    SELECT 'FechaVencimiento', row_no, ['M', 'CT'],
        CASE WHEN line_name = 'DESEMPLEO' THEN expiry SIMILAR TO '[0-9]{2}/[0-9]{2}/[0-9]{4};[0-9]{1,12}'
        ELSE expiry IS NULL OR @listed(line_name, x_expiry) END
    FROM claim_payments
    UNION ALL
    SELECT 'ValidacionOtrosDocumentos', row_no, ['G', 'CZ'],
        CASE WHEN line_code IS DISTINCT FROM '334' THEN true
        WHEN @listed(policy_no, docs_policies) THEN other_docs IN ('SI', 'NO', 'NA') ELSE other_docs IS NULL END
    FROM claim_payments
)
SELECT rule, row_no, array_to_string([letter || row_no FOR letter IN letters], ',') AS cells
FROM tests
WHERE passes IS NOT TRUE
