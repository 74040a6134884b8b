SELECT file_name, line_no,
    regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_id,
    regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
    trim(translate(role_code, chr(160) || chr(9), ''), ' ') AS role_code,
    trim(regexp_replace(person_name, '@space+', ' ', 'g'), ' ') AS person_name
FROM filing_rows
