WITH lines AS (
    SELECT line_name, false AS is_total, coalesce(sum(@money(own_value)), 0) AS own_total,
        coalesce(sum(@money(coinsurer_value)), 0) AS coinsurer_total
    FROM claim_payments
    WHERE line_name IS NOT NULL
    GROUP BY line_name
)
SELECT * FROM lines
UNION ALL
SELECT 'TOTAL_ACTUAL', true, coalesce(sum(own_total), 0), coalesce(sum(coinsurer_total), 0) FROM lines
