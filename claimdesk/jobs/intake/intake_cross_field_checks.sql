WITH tests (rule, row_no, letters, passes) AS (
    SELECT 'Fechas', row_no, ['V', 'Y'],
        @day(notice_date) <= @day(assigned_date)
    FROM claim_intake
    UNION ALL
    SELECT 'MesAsignacion', row_no, ['Z'],
        assigned_month = @months[month(@day(assigned_date))]
    FROM claim_intake
    UNION ALL
    SELECT 'SarlafValidacion', row_no, ['C', 'X'],
        case_no IS NOT DISTINCT FROM kyc_case_no OR @listed(case_no, x_kyc)
    FROM claim_intake
    UNION ALL
    SELECT 'ValidacionCodigos', row_no, ['A', 'L', 'S'],
        left(claim_no, 2) = right(line_code, 2) AND left(policy_no, 2) = right(line_code, 2)
        OR claim_no IS NOT DISTINCT FROM insured_doc
    FROM claim_intake
    UNION ALL
    SELECT 'ValidacionConceptoColumna', row_no, ['AJ'],
        CASE WHEN line_name = 'OTROS GASTOS' THEN @listed(concept, concepts) ELSE concept IS NULL END
    FROM claim_intake
)
SELECT rule, row_no, array_to_string([letter || row_no FOR letter IN letters], ',') AS cells
FROM tests
WHERE passes IS NOT TRUE
