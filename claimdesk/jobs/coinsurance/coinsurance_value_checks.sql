WITH typed AS (
    SELECT row_no, issue_type, @money(amount) AS whole, @money(own_value) AS own, @money(coinsurer_value) AS theirs,
        @ratio(own_share) AS own_ratio, translate(coinsurer_share, '% ', '') AS text, string_split(text, ';') AS pieces
    FROM claim_payments
),
products AS (
    SELECT *, whole::DECIMAL(22, 2) * own_ratio AS own_product,
        whole::DECIMAL(22, 2) * CASE
            WHEN text IS NULL THEN NULL
            WHEN len(pieces) < 2 THEN coalesce(@ratio(text), 0)
            WHEN pieces[1] SIMILAR TO '[0-9]{1,3}' AND pieces[2] SIMILAR TO '[0-9]{1,3}' THEN (pieces[1]::INT + pieces[2]::INT) * 0.01
            ELSE 0
        END::DECIMAL(7, 4) AS their_product
    FROM typed
),
tests (rule, row_no, computed, booked) AS (
    SELECT 'ValidacionPropioCalculado', row_no, @half_even(own_product)::DECIMAL(28, 6), own FROM products
    UNION ALL
    SELECT 'ValidacionCoaseguroCalculado', row_no, @half_even(their_product)::DECIMAL(28, 6), theirs
    FROM products WHERE issue_type = 'COASEGURO'
    UNION ALL
    SELECT 'ValorCienPorcientoCalculado', row_no,
        (coalesce(@half_even(own_product)::DECIMAL(28, 6), 0) + coalesce(their_product, 0))::DECIMAL(28, 6), whole
    FROM products
)
SELECT * FROM tests WHERE (computed = booked) IS NOT TRUE
