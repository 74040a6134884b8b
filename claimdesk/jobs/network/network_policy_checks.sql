WITH tests AS (
    SELECT row_no, bill.policy_no,
        unnest([
            'ValidacionTipoExpedicionPoliza', 'ValidacionTomadorCoaseguro', 'ValidacionDocumentoTomador',
            'ValidacionPorcentajes', 'ValidacionVRMovimiento'
        ]) AS rule,
        unnest(['AQ', 'P', 'Q', 'AW', 'AT']) AS letters,
        unnest([
            bill.issue_type IS NOT DISTINCT FROM master.issue_type,
            bill.holder IS NOT DISTINCT FROM master.holder,
            regexp_replace(bill.holder_doc, '^0*([0-9]+)$', '\1') IS NOT DISTINCT FROM master.holder_doc,
            @ratio(bill.own_share) + @ratio(bill.coinsurer_share) = 1,
            sign(@money(bill.amount)) * sign(@ratio(master.own_share)) > 0
        ]) AS passes
    FROM network_proposals AS bill
    LEFT JOIN policy_master AS master
        ON bill.policy_no IS NOT DISTINCT FROM master.policy_no AND master.holder_doc IS NOT NULL
    WHERE case_no IS NOT NULL
)
SELECT rule, row_no, letters || row_no AS cell, policy_no FROM tests WHERE passes IS NOT TRUE
