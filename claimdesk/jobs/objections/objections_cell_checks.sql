WITH tests (rule, row_no, letters, cell_text, passes) AS (
    SELECT 'ColumnasNoVacias', row_no, 'A', claim_no,
        claim_no IS NOT NULL
    FROM claim_objections
    UNION ALL
    SELECT 'ColumnasVacias', row_no, 'AN', closing_note,
        closing_note IS NULL
    FROM claim_objections
    UNION ALL
    SELECT 'DatoTipoNumero', row_no, 'AT', amount,
        translate(amount, ';.', '') SIMILAR TO '[0-9]+'
    FROM claim_objections
    UNION ALL
    SELECT 'DatosTipoFecha', row_no, 'AB', loss_date,
        @day(loss_date) IS NOT NULL
    FROM claim_objections
    UNION ALL
    SELECT 'FormatoNumeroRadicado', row_no, 'C', case_no,
        case_no SIMILAR TO '[0-9]{4}@space[0-9]{2}@space[0-9]{3}@space[0-9]{6}'
    FROM claim_objections
    UNION ALL
    SELECT 'ValidacionBeneficiarioTelefono', row_no, 'BG', phone,
        phone SIMILAR TO '[0-9]+' OR @listed(phone, phone_texts)
    FROM claim_objections
    UNION ALL
    SELECT 'ValidacionConcepto', row_no, 'AJ', concept,
        @listed(concept, objection_concepts)
    FROM claim_objections
)
SELECT rule, row_no, letters || row_no AS cell, cell_text
FROM tests
WHERE passes IS NOT TRUE
