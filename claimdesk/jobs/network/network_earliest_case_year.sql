SELECT file_name,
    min(CASE WHEN regexp_matches(case_no, '^[0-9]{4}') THEN left(case_no, 4)::INTEGER END) AS earliest_year,
    count(*) FILTER (NOT regexp_matches(case_no, '^[0-9]{4}')) AS unreadable
FROM network_proposals
GROUP BY file_name
