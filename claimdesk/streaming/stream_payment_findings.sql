WITH tests (rule, row_no, letters, passes) AS (
    SELECT 'FormatoNumeroRadicado', row_no, ['C'],
        case_no SIMILAR TO '[0-9]{4}@space[0-9]{2}@space[0-9]{3}@space[0-9]{6}'
    FROM claim_payments
    UNION ALL
    SELECT 'ValidacionConcepto', row_no, ['AJ'],
        @listed(concept, concepts)
    FROM claim_payments
    UNION ALL
    SELECT 'ValidacionAnioSiniestro', row_no, ['V', 'BU'],
        coalesce(@day(finance_date) - @day(notice_date) <= 730, true) OR @listed(case_no, x_overdue)
    FROM claim_payments
)
SELECT rule, row_no, array_to_string([letter || row_no FOR letter IN letters], ',') AS cells
FROM tests
WHERE passes IS NOT TRUE
