WITH entries AS (
    SELECT side, claim_no, case_no, cover, [insured_doc, holder, reserve] AS texts
    FROM (
        SELECT 'new' AS side, * FROM claim_intake
        UNION ALL BY NAME
        SELECT 'old' AS side, * FROM claim_archive WHERE book = 'intake_2024_11'
    )
    WHERE claim_no IS NOT NULL AND case_no IS NOT NULL AND cover IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY side, claim_no, case_no, cover)
)
SELECT claim_no, case_no, cover,
    coalesce(batch.texts, register.texts)[1] AS insured_doc,
    coalesce(batch.texts, register.texts)[2] AS holder,
    coalesce(batch.texts, register.texts)[3] AS reserve,
    CASE
        WHEN register.side IS NULL THEN 'inserted'
        WHEN batch.side IS NULL THEN 'kept'
        WHEN batch.texts IS DISTINCT FROM register.texts THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM (FROM entries WHERE side = 'new') AS batch
FULL JOIN (FROM entries WHERE side = 'old') AS register USING (claim_no, case_no, cover)
