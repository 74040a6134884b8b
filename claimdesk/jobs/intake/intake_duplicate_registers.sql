SELECT row_no, k3 AS key_3, count(*) OVER (PARTITION BY k3) AS copies, 'A' || row_no || ',C' || row_no AS cells
FROM @include(register_keys)
WHERE book = 'current'
QUALIFY count(*) OVER (PARTITION BY k1) > 1 AND NOT @listed(k1, x_dup1)
    AND count(*) OVER (PARTITION BY k2) > 1 AND NOT @listed(k2, x_dup2)
    AND count(*) OVER (PARTITION BY k3) > 1 AND NOT @listed(k3, x_dup3)
    AND count(*) OVER (PARTITION BY k4) > 1 AND NOT @listed(k4, x_dup4)
    AND count(*) OVER (PARTITION BY k5) > 1 AND NOT @listed(k5, x_dup5)
    AND count(*) OVER (PARTITION BY k6) > 1 AND NOT @listed(k6, x_dup6)
    AND count(*) OVER (PARTITION BY k7) > 1 AND NOT @listed(k7, x_dup7)
