WITH counts AS (
    SELECT side, @months[month(@day(movement_date))] AS month_name, count(reserve) AS records
    FROM (
        SELECT 'current' AS side, * FROM claim_objections
        UNION ALL BY NAME
        SELECT 'previous' AS side, * FROM claim_archive WHERE book = 'objections_2024_09'
    )
    WHERE line_name IS NOT NULL AND @day(movement_date) > '2024-01-01' AND @day(movement_date) < '2024-09-30'
    GROUP BY ALL
),
compared AS (
    SELECT month_name,
        max(records) FILTER (side = 'current') AS count_current,
        max(records) FILTER (side = 'previous') AS count_previous,
        coalesce(count_current = count_previous, false) AS counts_equal
    FROM counts
    GROUP BY month_name
)
SELECT *, bool_and(counts_equal) OVER () AS published FROM compared
