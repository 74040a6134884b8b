SELECT book, row_no, claim_no, case_no,
    coalesce(claim_no, 'nan') || '-' || coalesce(case_no, 'nan') AS k1,
    k1 || '-' || coalesce(cover, 'nan') AS k2,
    k2 || '-' || coalesce(reserve, 'nan') AS k3,
    k2 || '-' || coalesce(loss_date, 'nan') AS k4,
    k2 || '-' || coalesce(credit_no, '0') AS k5,
    coalesce(insured_doc, 'nan') || '-' || coalesce(cover, 'nan') || '-' || coalesce(reserve, 'nan') AS k6,
    coalesce(insured_doc, 'nan') || '-' || coalesce(cover, 'nan') || '-' || coalesce(credit_no, '0') AS k7
FROM (SELECT 'current' AS book, * FROM claim_intake UNION ALL BY NAME SELECT * FROM claim_archive)
