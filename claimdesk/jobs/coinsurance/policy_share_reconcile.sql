WITH master AS (
    SELECT policy_no, count(DISTINCT @ratio(own_share)) AS ratios,
        CASE WHEN ratios = 1 THEN min(@ratio(own_share)) END AS agreed_ratio
    FROM policy_master
    GROUP BY policy_no
),
payments AS (
    SELECT policy_no, CASE WHEN ratios = 1 THEN 'known' WHEN ratios > 1 THEN 'conflicting' ELSE 'missing' END AS terms,
        agreed_ratio, @money(own_value) AS own, @money(amount)::DECIMAL(22, 2) * agreed_ratio AS product,
        @money(amount) IS NOT NULL AND own IS NOT NULL AS readable
    FROM claim_payments
    LEFT JOIN master USING (policy_no)
    WHERE policy_no IS NOT NULL
)
SELECT policy_no, terms, agreed_ratio,
    count(*) FILTER (readable) AS payment_rows,
    coalesce(sum(own) FILTER (readable), 0) AS booked,
    CASE WHEN terms = 'known' THEN coalesce(sum(@half_even(product)) FILTER (readable), 0) END AS implied,
    booked - implied AS difference
FROM payments
GROUP BY policy_no, terms, agreed_ratio
