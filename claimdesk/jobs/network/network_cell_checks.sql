WITH tests (rule, row_no, letters, cell_text, passes) AS (
    SELECT 'ValidacionValorTipoNumero', row_no, 'AT', amount,
        translate(amount, ',.', '') SIMILAR TO '[0-9]+'
    FROM network_proposals WHERE case_no IS NOT NULL
    UNION ALL
    SELECT 'ValidacionValorTipoFecha', row_no, 'AB', loss_date,
        @day(loss_date) IS NOT NULL
    FROM network_proposals WHERE case_no IS NOT NULL
    UNION ALL
    SELECT 'ValidacionLongitudColumna', row_no, 'G', policy_no,
        policy_no SIMILAR TO '0*[1-9][0-9]{9}'
    FROM network_proposals WHERE case_no IS NOT NULL
    UNION ALL
    SELECT 'ValidacionColumnasNoVacias', row_no, 'BD', beneficiary,
        beneficiary IS NOT NULL
    FROM network_proposals WHERE case_no IS NOT NULL
    UNION ALL
    SELECT 'ValidacionColumnasVacias', row_no, 'AN', closing_note,
        closing_note IS NULL
    FROM network_proposals WHERE case_no IS NOT NULL
    UNION ALL
    SELECT 'ValidacionEspacios', row_no, 'A', claim_no,
        claim_no IS NULL OR NOT regexp_matches(claim_no, '@space')
    FROM network_proposals WHERE case_no IS NOT NULL
    UNION ALL
    SELECT 'ValidacionTipoDocumento', row_no, 'CO', doc_type,
        doc_type IS NULL OR @listed(doc_type, doc_types)
    FROM network_proposals
)
SELECT rule, row_no, letters || row_no AS cell, cell_text
FROM tests
WHERE passes IS NOT TRUE
