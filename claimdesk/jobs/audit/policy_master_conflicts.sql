SELECT policy_no, count(*) AS master_rows,
    concat_ws(',',
        CASE WHEN count(DISTINCT [holder]) > 1 THEN 'holder' END,
        CASE WHEN count(DISTINCT [holder_doc]) > 1 THEN 'holder_doc' END,
        CASE WHEN count(DISTINCT [coalesce(@ratio(own_share)::VARCHAR, own_share)]) > 1 THEN 'own_share' END,
        CASE WHEN count(DISTINCT [coinsurer]) > 1 THEN 'coinsurer' END,
        CASE WHEN count(DISTINCT [issue_type]) > 1 THEN 'issue_type' END
    ) AS conflicting_terms
FROM policy_master
WHERE policy_no IS NOT NULL
GROUP BY policy_no
HAVING master_rows > 1
