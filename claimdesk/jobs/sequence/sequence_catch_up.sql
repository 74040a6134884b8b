WITH october AS MATERIALIZED @include(listed_checkpoint),
november AS MATERIALIZED (
    WITH previous AS (FROM october), run AS (SELECT '2024-11' AS run_month) FROM @include(checkpoint_after_month)
),
december AS MATERIALIZED (
    WITH previous AS (FROM november), run AS (SELECT '2024-12' AS run_month) FROM @include(checkpoint_after_month)
),
january AS MATERIALIZED (
    WITH previous AS (FROM december), run AS (SELECT '2025-01' AS run_month) FROM @include(checkpoint_after_month)
),
opened AS (
    SELECT '2024-11' AS run_month, * FROM october
    UNION ALL SELECT '2024-12', * FROM november
    UNION ALL SELECT '2025-01', * FROM december
),
closed AS (
    SELECT '2024-11' AS run_month, * FROM november
    UNION ALL SELECT '2024-12', * FROM december
    UNION ALL SELECT '2025-01', * FROM january
),
settlements AS (
    SELECT series, run_month, count(DISTINCT payment_no) AS numbers
    FROM opened
    JOIN claim_payments USING (payment_no)
    WHERE kind IN ('carried', 'missing') AND left(@day(finance_date)::VARCHAR, 7) = run_month
    GROUP BY ALL
)
SELECT series, run_month, coalesce(max(numbers), 0) AS settled,
    count(*) FILTER (kind = 'missing') AS missing,
    count(DISTINCT payment_no) FILTER (kind IN ('carried', 'missing')) AS pending,
    max(payment_no) FILTER (kind = 'last') AS last_no
FROM closed
LEFT JOIN settlements USING (series, run_month)
GROUP BY series, run_month
