SELECT list_name,
    count(DISTINCT entry) AS distinct_entries,
    count(*) - count(entry) AS null_rows,
    count(entry) - count(DISTINCT entry) AS repeated_rows,
    count(DISTINCT entry) FILTER (regexp_matches(entry, '^@space|@space$|@space{2}')) AS untidy_entries
FROM rule_lists
GROUP BY list_name
