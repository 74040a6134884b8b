WITH typed AS (
    SELECT row_no, claim_no, @money(amount) AS amount, @ratio(own_share) AS own_ratio, @day(finance_date) AS finance_on
    FROM claim_payments
),
judged AS (
    SELECT *,
        nullif(concat_ws(',',
            CASE WHEN claim_no IS NULL THEN 'claim_no' END,
            CASE WHEN amount IS NULL THEN 'amount' END,
            CASE WHEN own_ratio IS NULL THEN 'own_share' END,
            CASE WHEN finance_on IS NULL THEN 'finance_date' END
        ), '') AS problems
    FROM typed
)
SELECT row_no, CASE WHEN problems IS NULL THEN 'loaded' ELSE 'quarantine' END AS destination, * EXCLUDE (row_no)
FROM judged
