WITH bills AS (
    SELECT amount, regexp_extract(file_name, '\(([^)]*)\)', 1) AS bracket, translate(bracket, '-/', '/-') AS slashed
    FROM network_proposals
    WHERE case_no IS NOT NULL AND bracket LIKE '__-__-____'
),
days AS (
    SELECT @day(slashed) AS version_date, count(*) AS added_rows, sum(@pesos(amount)) AS added_amount
    FROM bills
    WHERE version_date IS NOT NULL
    GROUP BY version_date
)
SELECT version_date, added_rows,
    ((SELECT count(*) FROM network_history) + sum(added_rows) OVER (ORDER BY version_date))::BIGINT AS total_rows,
    (
        (SELECT coalesce(sum(@pesos(amount)), 0) FROM network_history) + sum(added_amount) OVER (ORDER BY version_date)
    )::DECIMAL(38, 0) AS total_amount
FROM days
