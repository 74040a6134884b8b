SELECT row_no, claim.policy_no, claim.holder, master.holder AS listed_holder, 'G' || row_no || ',P' || row_no AS cells
FROM claim_intake AS claim
LEFT JOIN policy_master AS master ON claim.policy_no IS NOT DISTINCT FROM master.policy_no
WHERE (claim.holder = master.holder) IS NOT TRUE
    AND NOT EXISTS (FROM rule_lists WHERE list_name = 'x_holder' AND entry IS NOT DISTINCT FROM claim.policy_no)
