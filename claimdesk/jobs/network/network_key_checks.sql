WITH tests (rule, row_no, letters, cell_text, passes) AS (
    SELECT 'ValidacionNumeroSiniestro', row_no, 'A', claim_no,
        @listed(claim_no, x_net_claim) OR insured_doc SIMILAR TO '[0-9]+'
        AND claim_no = regexp_extract(insured_doc, '^0*([0-9]+)$', 1) || strftime(@day(loss_date), '%d%m%Y')
    FROM network_proposals WHERE case_no IS NOT NULL
    UNION ALL
    SELECT 'ValidacionNumeroPoliza', row_no, 'G', policy_no,
        left(policy_no, 2) IN ('31', '35') OR @listed(policy_no, x_net_policy)
    FROM network_proposals WHERE case_no IS NOT NULL
    UNION ALL
    SELECT 'ValidacionCoaseguradora', row_no, 'AV', coinsurer,
        @listed(coinsurer, coinsurers) OR own_share SIMILAR TO '0*1(\.0+)?'
    FROM network_proposals WHERE case_no IS NOT NULL
)
SELECT rule, row_no, letters || row_no AS cell, cell_text
FROM tests
WHERE passes IS NOT TRUE
