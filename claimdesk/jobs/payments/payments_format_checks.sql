WITH tests (rule, row_no, letters, cell_text, passes) AS (
    SELECT 'ValidacionCaracteresEspeciales', row_no, 'A', claim_no,
        claim_no IS NULL OR NOT regexp_matches(claim_no, '[^a-zA-Z0-9]')
    FROM claim_payments
    UNION ALL
    SELECT 'FormatoNumeroRadicado', row_no, 'C', case_no,
        case_no SIMILAR TO '[0-9]{4}@space[0-9]{2}@space[0-9]{3}@space[0-9]{6}'
    FROM claim_payments
    UNION ALL
    SELECT 'EspaciosDobles', row_no, 'BD', beneficiary,
        beneficiary IS NULL OR NOT regexp_matches(beneficiary, '@space{2}')
    FROM claim_payments
    UNION ALL
    SELECT 'FormatoPorcentaje', row_no, 'AW', own_share,
        replace(own_share, ' ', '') SIMILAR TO '[0-9]+\.[0-9]{1,2}|[0-9]{2}%;[0-9]{2}%|1'
    FROM claim_payments
    UNION ALL
    SELECT 'FormatoPorcentaje', row_no, 'AY', coinsurer_share,
        coinsurer_share IS NULL OR replace(coinsurer_share, ' ', '') SIMILAR TO '[0-9]+\.[0-9]{1,2}|[0-9]{2}%;[0-9]{2}%'
    FROM claim_payments
    UNION ALL
    SELECT 'IdentificacionPagos', row_no, 'BX', payment_ident,
        coalesce(NOT regexp_matches(payment_ident, '^@space|@space$|@space{2}'), @listed(case_no, x_ident))
    FROM claim_payments
)
SELECT rule, row_no, letters || row_no AS cell, cell_text
FROM tests
WHERE passes IS NOT TRUE
