WITH tests AS (
    SELECT unnest(['ValidacionValores', 'ValidacionRadicadoFormato', 'ValidacionValor100Formato']) AS rule,
        row_no, pay_key, @pesos(pairs.amount) AS amount, @pesos(approved_text) AS approved,
        unnest([
            @pesos(pairs.amount) = @pesos(approved_text) OR @listed(pay_key, x_value),
            translate(case_no, ',.', '') SIMILAR TO '[0-9]+' OR @listed(pay_key, x_case_format),
            translate(pairs.amount, ',.', '') SIMILAR TO '[0-9]+' OR @listed(pairs.amount, x_amount_format)
        ]) AS passes
    FROM @include(bills_with_invoices) AS pairs
)
SELECT * EXCLUDE (passes) FROM tests WHERE passes IS NOT TRUE
