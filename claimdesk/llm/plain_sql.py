"""Unoptimized DuckDB SQL reference implementations of selected corpus jobs, run on the input tables."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

QUALITY_COUNTS_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body, {_WORDS} AS words FROM documents
),
triples AS (
    SELECT row, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW along AS (PARTITION BY row ORDER BY place)
),
repeated AS (
    SELECT row, unnest(range(place, place + 3)) AS covered
    FROM (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row, triple) > 1)
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (SELECT *, [line FOR line IN split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines FROM docs)
LEFT JOIN (SELECT row, count(DISTINCT covered) AS covered FROM repeated GROUP BY row) USING (row)
"""

SUBSTRING_DEDUP_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT row, doc_id FROM docs) LEFT JOIN judged USING (row)
GROUP BY row, doc_id
"""
