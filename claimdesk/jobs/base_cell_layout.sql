SELECT column_name, position, CASE WHEN position >= 26 THEN chr(64 + position // 26) ELSE '' END || chr(65 + position % 26) AS letters
FROM (SELECT column_name, (row_number() OVER () - 3)::INTEGER AS position FROM (DESCRIBE claim_archive))
WHERE position BETWEEN 0 AND 110
