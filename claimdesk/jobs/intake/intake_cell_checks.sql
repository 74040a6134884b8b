WITH tests (rule, row_no, letters, cell_text, passes) AS (
    SELECT 'ValidacionesTipoNumero', row_no, 'AI', reserve,
        translate(reserve, ',.', '') SIMILAR TO '[0-9]+'
    FROM claim_intake
    UNION ALL
    SELECT 'ValidacionesTipoNumero', row_no, 'Q', holder_doc,
        holder_doc IS NULL OR holder_doc SIMILAR TO '@space*[+-]?[0-9]+@space*'
    FROM claim_intake
    UNION ALL
    SELECT 'ValidacionTipoFecha', row_no, 'AB', loss_date,
        loss_date IS NULL OR loss_date = @day(loss_date)::VARCHAR
    FROM claim_intake
    UNION ALL
    SELECT 'ValidacionColumnasSinEspacios', row_no, 'AN', closing_note,
        closing_note IS NULL
    FROM claim_intake
    UNION ALL
    SELECT 'CaracteresEspeciales', row_no, 'R', insured_name,
        insured_name IS NULL OR @listed(insured_name, x_name)
        OR insured_name SIMILAR TO '([a-zA-Z0-9ñÑ]|@space)*' AND NOT regexp_matches(insured_name, '^ | $|  ')
    FROM claim_intake
    UNION ALL
    SELECT 'ValidacionRamos', row_no, 'M', line_name,
        @listed(line_name, lines)
    FROM claim_intake
)
SELECT rule, row_no, letters || row_no AS cell, cell_text
FROM tests
WHERE passes IS NOT TRUE
