WITH tests (rule, row_no, letters, passes) AS (
    SELECT 'CheckBeneficiarioSarlaf', row_no, ['CH', 'CI', 'CL'],
        CASE kyc_form WHEN 'SI' THEN kyc_filled = 'X' WHEN 'NO' THEN kyc_filled IS NULL AND kyc_exempt = 'X' END
    FROM claim_objections
    UNION ALL
    SELECT 'FechaVencimiento', row_no, ['M', 'CT'],
        @listed(case_no, x_expiry) OR CASE WHEN line_name = 'DESEMPLEO'
        THEN expiry SIMILAR TO '[0-9]{2}/[0-9]{2}/[0-9]{4};[0-9]{1,12}' OR @listed(expiry, expiry_texts) ELSE expiry IS NULL END
    FROM claim_objections
    UNION ALL
    SELECT 'ValidacionCodePrefixes', row_no, ['A', 'G', 'L', 'S'],
        left(claim_no, 2) = right(line_code, 2) AND left(policy_no, 2) = right(line_code, 2)
        OR claim_no IS NOT DISTINCT FROM insured_doc
    FROM claim_objections
    UNION ALL
    SELECT 'ValidacionValorCoaseguradora', row_no, ['AW', 'AZ'],
        CASE WHEN own_share SIMILAR TO '0*1(\.0+)?' THEN coinsurer_value IS NULL
        ELSE translate(coinsurer_value, ';,.', '') SIMILAR TO '[0-9]+' END
    FROM claim_objections
)
SELECT rule, row_no, array_to_string([letter || row_no FOR letter IN letters], ',') AS cells
FROM tests
WHERE passes IS NOT TRUE
