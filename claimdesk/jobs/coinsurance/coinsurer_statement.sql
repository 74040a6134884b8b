WITH payments AS (
    SELECT row_no, left(@day(finance_date)::VARCHAR, 7) AS finance_month, @money(amount)::DECIMAL(22, 2) AS pesos,
        string_split(coinsurer, ';') AS names, string_split(coinsurer_share, ';') AS shares
    FROM claim_payments
    WHERE issue_type = 'COASEGURO' AND finance_month IS NOT NULL AND pesos IS NOT NULL AND len(names) = len(shares)
),
pieces AS (
    SELECT row_no, finance_month, pesos, trim(unnest(names), ' ') AS company, trim(unnest(shares), ' ') AS text
    FROM payments
),
accepted AS (
    SELECT company, finance_month,
        pesos * CASE
            WHEN text SIMILAR TO '[0-9]{1,3}%' THEN rtrim(text, '%')::INT * 0.01
            WHEN text SIMILAR TO '[01](\.[0-9]{1,4})?' THEN text::DECIMAL(7, 4)
        END::DECIMAL(7, 4) AS product
    FROM pieces
    QUALIFY bool_and(company <> '' AND product IS NOT NULL) OVER (PARTITION BY row_no)
)
SELECT company, finance_month, count(*) AS pieces, sum(@half_even(product))::DECIMAL(38, 2) AS owed
FROM accepted
GROUP BY ALL
