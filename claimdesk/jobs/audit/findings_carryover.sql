WITH tests AS (
    SELECT side, claim_no, case_no, cover,
        unnest(['Fechas', 'ValidacionesTipoNumero']) AS rule,
        unnest([@day(notice_date) <= @day(assigned_date), translate(reserve, ',.', '') SIMILAR TO '[0-9]+']) AS passes
    FROM (
        SELECT 'now' AS side, * FROM claim_intake
        UNION ALL BY NAME
        SELECT 'before' AS side, * FROM claim_archive WHERE book = 'intake_2024_11'
    )
    WHERE claim_no IS NOT NULL AND case_no IS NOT NULL AND cover IS NOT NULL
)
SELECT claim_no, case_no, cover, rule,
    count(*) FILTER (side = 'before' AND passes IS NOT TRUE) AS failing_before,
    count(*) FILTER (side = 'now' AND passes IS NOT TRUE) AS failing_now,
    CASE
        WHEN failing_before > 0 AND failing_now > 0 THEN 'open'
        WHEN failing_now > 0 THEN 'new'
        WHEN bool_or(side = 'now') THEN 'fixed'
        ELSE 'gone'
    END AS status
FROM tests
GROUP BY claim_no, case_no, cover, rule
HAVING failing_before + failing_now > 0
