WITH closed AS (
    SELECT side, row_no,
        concat_ws('-', coalesce(claim_no, 'nan'), coalesce(case_no, 'nan'), coalesce(cover, 'nan'), coalesce(reserve, 'nan'))
            AS diff_key
    FROM (
        SELECT 'ARCHIVO ACTUAL' AS side, * FROM claim_intake
        UNION ALL BY NAME
        SELECT 'ARCHIVO ANTERIOR' AS side, * FROM claim_archive WHERE book = 'intake_2024_11'
    )
    WHERE @day(assigned_date) > '2024-01-01' AND @day(assigned_date) < '2024-11-30'
)
SELECT *, 'A' || row_no || ',C' || row_no || ',AG' || row_no || ',AI' || row_no AS cells
FROM closed AS here
WHERE NOT EXISTS (FROM closed AS there WHERE there.side <> here.side AND there.diff_key = here.diff_key)
