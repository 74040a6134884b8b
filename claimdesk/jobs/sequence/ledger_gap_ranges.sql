WITH present AS (
    SELECT DISTINCT payment_no, (payment_no - (payment_no % 1000000 + 1000000) % 1000000) // 1000000 AS series
    FROM payment_ledger
    WHERE payment_no IS NOT NULL
),
gaps AS (
    SELECT series, payment_no + 1 AS gap_start, lead(payment_no) OVER (PARTITION BY series ORDER BY payment_no) - 1 AS gap_end
    FROM present
    QUALIFY gap_end >= gap_start
)
SELECT series, gap_start, gap_end, gap_end - gap_start + 1 AS gap_size, count(DISTINCT payment_no) AS paid_numbers
FROM gaps
LEFT JOIN claim_payments ON payment_no BETWEEN gap_start AND gap_end
GROUP BY ALL
