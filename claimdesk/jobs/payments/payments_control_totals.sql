SELECT
    coalesce(sum(@money(amount)), 0) AS total_amount,
    coalesce(sum(@money(own_value)), 0) AS total_own,
    coalesce(sum(@money(coinsurer_value)), 0) AS total_coinsurer,
    total_own + total_coinsurer AS total_computed,
    total_computed = total_amount AS is_valid
FROM claim_payments
