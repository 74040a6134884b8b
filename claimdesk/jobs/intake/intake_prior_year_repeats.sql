WITH keyed AS @include(register_keys),
last_year AS (SELECT * FROM keyed WHERE book = 'intake_2023_12')
SELECT row_no, claim_no, case_no, k3 AS key_3
FROM keyed
WHERE book = 'current' AND case_no LIKE '2023%'
    AND k1 IN (SELECT k1 FROM last_year)
    AND k2 IN (SELECT k2 FROM last_year)
    AND k3 IN (SELECT k3 FROM last_year)
    AND k4 IN (SELECT k4 FROM last_year)
    AND k5 IN (SELECT k5 FROM last_year)
    AND k6 IN (SELECT k6 FROM last_year)
    AND k7 IN (SELECT k7 FROM last_year)
    AND NOT (
        @listed(k1, x_year1)
        AND @listed(k2, x_year2)
        AND @listed(k3, x_year3)
        AND @listed(k4, x_year4)
        AND @listed(k5, x_year5)
        AND @listed(k6, x_year6)
        AND @listed(k7, x_year7)
    )
