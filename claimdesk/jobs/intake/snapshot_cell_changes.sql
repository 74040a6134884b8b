WITH entries AS (
    SELECT *
    FROM (
        SELECT 'new' AS side, * FROM claim_intake
        UNION ALL BY NAME
        SELECT 'old' AS side, * FROM claim_archive WHERE book = 'intake_2024_11'
    )
    WHERE claim_no IS NOT NULL AND case_no IS NOT NULL AND cover IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY side, claim_no, case_no, cover)
),
cells AS (
    SELECT *
    FROM (SELECT [claim_no, case_no, cover] AS record, * REPLACE (payment_no::VARCHAR AS payment_no) FROM entries)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (record, side, row_no))))
)
SELECT later.row_no, earlier.row_no AS old_row_no, column_name, earlier.text AS old_text, later.text AS new_text,
    letters || later.row_no AS cell
FROM cells AS later
JOIN cells AS earlier USING (record, column_name)
JOIN @include(base_cell_layout) USING (column_name)
WHERE later.side = 'new' AND earlier.side = 'old' AND later.text IS DISTINCT FROM earlier.text
    AND (column_name = 'assigned_date' AND @day(later.text) = @day(earlier.text)) IS NOT TRUE
