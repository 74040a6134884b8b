WITH tests (rule, row_no, letters, cell_text, passes) AS (
    SELECT 'ValidacionRamos', row_no, 'M', line_name,
        @listed(line_name, lines)
    FROM claim_payments
    UNION ALL
    SELECT 'ValidacionConcepto', row_no, 'AJ', concept,
        @listed(concept, concepts)
    FROM claim_payments
    UNION ALL
    SELECT 'ValidacionAmparos', row_no, 'AG', cover,
        @listed(cover, covers) OR @listed(cover, x_cover)
    FROM claim_payments
    UNION ALL
    SELECT 'CompaniaCoaseguradora', row_no, 'AV', coinsurer,
        coinsurer IS NULL OR @listed(coinsurer, coinsurers)
    FROM claim_payments
    UNION ALL
    SELECT 'OpcionesSarlaf', row_no, 'CH', kyc_form,
        kyc_form IS NULL OR kyc_form IN ('SI', 'NO')
    FROM claim_payments
    UNION ALL
    SELECT 'ValidacionEventoCinco', row_no, 'DG', event_five,
        event_five IS NULL OR event_five IN ('SI', 'NO')
    FROM claim_payments
    UNION ALL
    SELECT 'ValidacionExento', row_no, 'CL', kyc_exempt,
        kyc_exempt IS NULL OR kyc_exempt = 'X'
    FROM claim_payments
)
SELECT rule, row_no, letters || row_no AS cell, cell_text
FROM tests
WHERE passes IS NOT TRUE
