WITH measures AS (
    SELECT line_name, list_position(@months, regexp_replace(assigned_month, '@space', '', 'g')) AS month,
        trunc(coalesce(sum(@money(reserve)), 0)) AS reserves, count(reserve) AS records
    FROM claim_intake
    WHERE line_name IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
),
cells (report, line_name, month, value) AS (
    SELECT 'VALOR_RESERVA', line_name, month, reserves FROM measures
    UNION ALL SELECT 'TOTAL_REGISTROS', line_name, month, records FROM measures
),
with_totals AS (
    SELECT report, line_name, false AS is_total, month, value FROM cells
    UNION ALL SELECT report, 'TOTAL_ACTUAL', true, month, value FROM cells
    UNION ALL SELECT unnest(['VALOR_RESERVA', 'TOTAL_REGISTROS']), 'TOTAL_ACTUAL', true, NULL, NULL
)
SELECT report, line_name, is_total,
    coalesce(sum(value) FILTER (month = 1), 0)::BIGINT AS enero,
    coalesce(sum(value) FILTER (month = 2), 0)::BIGINT AS febrero,
    coalesce(sum(value) FILTER (month = 3), 0)::BIGINT AS marzo,
    coalesce(sum(value) FILTER (month = 4), 0)::BIGINT AS abril,
    coalesce(sum(value) FILTER (month = 5), 0)::BIGINT AS mayo,
    coalesce(sum(value) FILTER (month = 6), 0)::BIGINT AS junio,
    coalesce(sum(value) FILTER (month = 7), 0)::BIGINT AS julio,
    coalesce(sum(value) FILTER (month = 8), 0)::BIGINT AS agosto,
    coalesce(sum(value) FILTER (month = 9), 0)::BIGINT AS septiembre,
    coalesce(sum(value) FILTER (month = 10), 0)::BIGINT AS octubre,
    coalesce(sum(value) FILTER (month = 11), 0)::BIGINT AS noviembre,
    coalesce(sum(value) FILTER (month = 12), 0)::BIGINT AS diciembre
FROM with_totals
GROUP BY ALL
