WITH lines AS (
    SELECT side, regexp_replace(assigned_month, '@space', '', 'g') AS month_name,
        trunc(coalesce(sum(@money(reserve)), 0)) AS reserves, count(reserve) AS records
    FROM (
        SELECT 'current' AS side, * FROM claim_intake
        UNION ALL BY NAME
        SELECT 'previous' AS side, * FROM claim_archive WHERE book = 'intake_2024_11'
    )
    WHERE line_name IS NOT NULL AND @day(assigned_date) > '2024-01-01' AND @day(assigned_date) < '2024-11-30'
    GROUP BY side, month_name, line_name
),
compared AS (
    SELECT month_name,
        (sum(reserves) FILTER (side = 'current'))::BIGINT AS sum_current,
        (sum(reserves) FILTER (side = 'previous'))::BIGINT AS sum_previous,
        (sum(records) FILTER (side = 'current'))::BIGINT AS count_current,
        (sum(records) FILTER (side = 'previous'))::BIGINT AS count_previous,
        coalesce(sum_current = sum_previous, false) AS sums_equal,
        coalesce(count_current = count_previous, false) AS counts_equal
    FROM lines
    WHERE list_contains(@months, month_name)
    GROUP BY month_name
)
SELECT *, bool_and(sums_equal) OVER () AS published FROM compared
