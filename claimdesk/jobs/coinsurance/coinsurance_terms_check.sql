WITH payments AS (SELECT row_no, policy_no, coinsurer, @ratio(own_share) AS own_ratio FROM claim_payments),
master AS (SELECT policy_no, @ratio(own_share) AS listed_ratio FROM policy_master)
SELECT 'ValidacionPorcentajePropio' AS rule, row_no, 'AW' || row_no AS cell, own_ratio, listed_ratio
FROM payments
LEFT JOIN master ON payments.policy_no IS NOT DISTINCT FROM master.policy_no
WHERE (own_ratio = listed_ratio) IS NOT TRUE
UNION ALL
SELECT 'ValidacionCoaseguro', row_no, 'AV' || row_no, own_ratio, NULL
FROM payments
WHERE CASE WHEN own_ratio = 1 THEN coinsurer IS NOT NULL ELSE NOT @listed(coinsurer, coinsurers) END
