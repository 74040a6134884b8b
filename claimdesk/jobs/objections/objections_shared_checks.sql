WITH claim_payments AS (FROM claim_objections)
SELECT rule, row_no, cell AS cells
FROM @include(payments_type_checks) WHERE rule IN ('ValidacionSap', 'LongitudValor', 'ValidacionAcuerdo')
UNION ALL
SELECT rule, row_no, cell
FROM @include(payments_format_checks) WHERE rule NOT IN ('FormatoNumeroRadicado', 'IdentificacionPagos')
UNION ALL
SELECT rule, row_no, cell FROM @include(payments_list_checks) WHERE rule <> 'ValidacionConcepto'
UNION ALL
SELECT * FROM @include(payments_conditional_checks) WHERE rule IN ('ObligatorioDesempleo', 'ValidacionOtrosDocumentos')
UNION ALL
SELECT * FROM @include(payments_date_checks) WHERE rule IN ('Fechas1', 'Fechas3', 'ValidacionMesCorte')
