WITH measures AS (
    SELECT line_name, month(@day(finance_date)) AS month, trunc(sum(@money(amount))) AS amounts,
        count(amount) AS records, sum(@money(own_value)) AS own, sum(@money(coinsurer_value)) AS theirs
    FROM claim_payments
    WHERE line_name IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
),
cells (report, line_name, month, value) AS (
    SELECT 'VALOR MOVIMIENTO', line_name, month, amounts::DECIMAL(38, 2) FROM measures
    UNION ALL SELECT 'CANTIDAD REGISTROS', line_name, month, records FROM measures
    UNION ALL SELECT 'VALOR PROPIO', line_name, month, own FROM measures
    UNION ALL SELECT 'VALOR COASEGURADORA', line_name, month, theirs FROM measures
),
with_totals AS (
    SELECT report, line_name, false AS is_total, month, value FROM cells
    UNION ALL SELECT report, 'TOTAL_ACTUAL', true, month, value FROM cells
    UNION ALL SELECT unnest(['VALOR MOVIMIENTO', 'CANTIDAD REGISTROS', 'VALOR PROPIO', 'VALOR COASEGURADORA']),
        'TOTAL_ACTUAL', true, NULL, NULL
)
SELECT report, line_name, is_total,
    coalesce(sum(value) FILTER (month = 1), 0)::DECIMAL(38, 2) AS enero,
    coalesce(sum(value) FILTER (month = 2), 0)::DECIMAL(38, 2) AS febrero,
    coalesce(sum(value) FILTER (month = 3), 0)::DECIMAL(38, 2) AS marzo,
    coalesce(sum(value) FILTER (month = 4), 0)::DECIMAL(38, 2) AS abril,
    coalesce(sum(value) FILTER (month = 5), 0)::DECIMAL(38, 2) AS mayo,
    coalesce(sum(value) FILTER (month = 6), 0)::DECIMAL(38, 2) AS junio,
    coalesce(sum(value) FILTER (month = 7), 0)::DECIMAL(38, 2) AS julio,
    coalesce(sum(value) FILTER (month = 8), 0)::DECIMAL(38, 2) AS agosto,
    coalesce(sum(value) FILTER (month = 9), 0)::DECIMAL(38, 2) AS septiembre,
    coalesce(sum(value) FILTER (month = 10), 0)::DECIMAL(38, 2) AS octubre,
    coalesce(sum(value) FILTER (month = 11), 0)::DECIMAL(38, 2) AS noviembre,
    coalesce(sum(value) FILTER (month = 12), 0)::DECIMAL(38, 2) AS diciembre
FROM with_totals
GROUP BY ALL
