WITH rolls AS (
    SELECT desk, cutoff, (cutoff - INTERVAL 1 MONTH)::DATE AS closed_until,
        desk || strftime(cutoff, '_%Y_%m') AS book, desk || strftime(closed_until, '_%Y_%m') AS book_before
    FROM unnest(['intake', 'objections']) AS desks (desk),
        unnest(['2024-09-30', '2024-10-31', '2024-11-30', '2024-12-31']::DATE[]) AS cutoffs (cutoff)
),
sheets AS (
    SELECT 'intake' AS desk, * FROM claim_intake WHERE sheet IN ('CASOS NUEVOS', 'OGDS')
    UNION ALL BY NAME SELECT 'objections' AS desk, * FROM claim_objections
    UNION ALL BY NAME SELECT split_part(book, '_', 1) AS desk, * FROM claim_archive
),
entries AS (
    SELECT desk, book AS archived_in, line_name,
        if(desk = 'intake', @day(assigned_date), @day(movement_date)) AS day,
        if(desk = 'intake', list_position(@months, regexp_replace(assigned_month, '@space', '', 'g')), month(day)) AS month,
        (reserve IS NOT NULL)::INT AS record, if(desk = 'intake', coalesce(@money(reserve), 0), record) AS measure
    FROM sheets
),
copies AS (
    SELECT book, entries.* FROM rolls JOIN entries USING (desk)
    WHERE archived_in IS NULL AND day BETWEEN '2024-01-01' AND cutoff
),
books AS (
    SELECT archived_in AS book, * FROM entries WHERE archived_in IS NOT NULL
    UNION ALL FROM copies WHERE book NOT IN (SELECT book FROM claim_archive)
),
lines AS (
    SELECT book, is_copy, month, trunc(sum(measure)) AS total
    FROM (
        SELECT book, true AS is_copy, closed_until, day, line_name, month, measure FROM rolls JOIN copies USING (book)
        UNION ALL
        SELECT rolls.book, false, closed_until, day, line_name, month, measure
        FROM rolls JOIN books ON books.book = book_before
    )
    WHERE line_name IS NOT NULL AND month IS NOT NULL AND day > '2024-01-01' AND day < closed_until
    GROUP BY book, is_copy, month, line_name
),
unequal AS (
    SELECT book FROM lines GROUP BY book, month
    HAVING sum(total) FILTER (is_copy) IS DISTINCT FROM sum(total) FILTER (NOT is_copy)
),
outcomes AS (
    SELECT desk, cutoff, book,
        (SELECT min(books.book) FROM books WHERE books.book = book_before) AS previous_book,
        (SELECT count(*) FROM copies WHERE copies.book = rolls.book) AS copy_rows,
        (SELECT count(*) FROM books WHERE books.book = rolls.book) AS book_rows,
        (SELECT count(*) FROM unequal WHERE unequal.book = rolls.book) AS differences,
        (
            SELECT count(*) FROM copies
            WHERE copies.book = rolls.book AND line_name IS NOT NULL AND month IS NOT NULL AND record = 1
        ) AS records
    FROM rolls
)
SELECT * EXCLUDE (differences, records),
    if(previous_book IS NULL, 0, differences) AS unequal_months,
    unequal_months = 0 AS published,
    last_value(if(published, records, NULL) IGNORE NULLS) OVER (PARTITION BY desk ORDER BY cutoff) AS saved_count
FROM outcomes
