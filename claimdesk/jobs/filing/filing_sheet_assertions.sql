WITH cleaned AS (
    SELECT file_name,
        coalesce(trim(translate(role_code, chr(160) || chr(9), ''), ' '), '') AS role,
        coalesce(trim(translate(tax_id, chr(160) || chr(9), ''), ' '), '') AS person,
        coalesce(trim(translate(client_tax_id, chr(160) || chr(9), ''), ' '), '') AS client
    FROM filing_rows
)
SELECT file_name,
    bool_or(role = '9') AS has_representative,
    count(nullif(person, '')) > count(DISTINCT nullif(person, '')) AS has_repeated_id,
    bool_or(person = client) AS client_present,
    has_representative AND client_present AND NOT has_repeated_id AS passed
FROM cleaned
GROUP BY file_name
