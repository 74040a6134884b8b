SELECT line_name, left(@day(finance_date)::VARCHAR, 7) AS finance_month, count(*) AS row_count,
    coalesce(sum(@money(amount)), 0) AS total_amount,
    coalesce(sum(@money(own_value)), 0) AS total_own,
    coalesce(sum(@money(coinsurer_value)), 0) AS total_coinsurer,
    total_amount = total_own + total_coinsurer AS balanced
FROM claim_payments
WHERE line_name IS NOT NULL AND finance_month IS NOT NULL
GROUP BY line_name, finance_month
