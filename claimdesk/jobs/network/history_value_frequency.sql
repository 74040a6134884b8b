SELECT proposed.case_no, nullif(count(paid_year), 0) AS times_paid, min(paid_year) AS first_year, max(paid_year) AS last_year
FROM (SELECT DISTINCT case_no FROM network_proposals WHERE case_no IS NOT NULL) AS proposed
LEFT JOIN network_history AS paid ON replace(paid.case_no, ' -', '') = proposed.case_no
GROUP BY proposed.case_no
