WITH tests (rule, row_no, letters, passes) AS (
    SELECT 'Fechas1', row_no, ['AB', 'B'],
        @day(loss_date) < @day(filed_date) OR @listed(case_no, x_dates)
    FROM claim_payments
    UNION ALL
    SELECT 'Fechas2', row_no, ['BU', 'AS'],
        @day(finance_date) >= @day(movement_date) OR @listed(case_no, x_dates)
    FROM claim_payments
    UNION ALL
    SELECT 'Fechas3', row_no, ['V', 'Y'],
        @day(notice_date) <= @day(assigned_date) OR @listed(case_no, x_dates)
    FROM claim_payments
    UNION ALL
    SELECT 'Fechas4', row_no, ['BU', 'AB'],
        @day(finance_date) > @day(loss_date) OR @listed(case_no, x_dates)
    FROM claim_payments
    UNION ALL
    SELECT 'ValidacionMesCorte', row_no, ['AR'],
        movement_month = @months[month(@day(movement_date))] OR @listed(case_no, x_month)
    FROM claim_payments
)
SELECT rule, row_no, array_to_string([letter || row_no FOR letter IN letters], ',') AS cells
FROM tests
WHERE passes IS NOT TRUE
