"""DuckDB reference queries for the loading jobs."""

from shelfwise.plans.inputs_sql import LATEST_RATING_EVENTS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^";]*)'

RATING_DUMP_LOAD = f"""
WITH lines AS (
    SELECT *, if(ends_with(raw_line, chr(13)), raw_line[:-2], raw_line) AS line FROM rating_dump
),
split AS (
    SELECT *, unnest(regexp_extract(line, '^{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN}$', ['a', 'b', 'c']))
    FROM lines
),
unquoted AS (
    SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN [a, b, c]] AS v FROM split
),
checked AS (
    SELECT *, CASE
        WHEN line IS NULL OR NOT regexp_full_match(line, '{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN}')
            THEN 'malformed'
        WHEN v = ['User-ID', 'ISBN', 'Book-Rating'] THEN 'header'
        WHEN NOT regexp_full_match(v[1], '[0-9]{{1,18}}') THEN 'bad_user'
        WHEN v[2] = '' THEN 'bad_isbn'
        WHEN NOT regexp_full_match(v[3], '[0-9]{{1,2}}') OR try_cast(v[3] AS INT) > 10
            THEN 'bad_rating'
        ELSE 'loaded' END AS status
    FROM unquoted
)
SELECT line_id, file_name, status, if(status = 'loaded', v[1], NULL)::BIGINT AS user_id,
    if(status = 'loaded', v[2], NULL) AS isbn,
    if(status = 'loaded', v[3], NULL)::BIGINT AS book_rating
FROM checked
"""

SOURCE_INTEGRITY_AUDIT = """
WITH wide AS (
    SELECT 'book_ratings' AS table_name, count(*) AS n_rows,
        count(*) - count(user_id) AS null_user, count(*) - count(isbn) AS null_isbn,
        count(*) - count(book_rating) AS null_rating,
        count(*) FILTER (book_rating NOT BETWEEN 0 AND 10) AS rating_off_scale,
        (SELECT count(user_id) FROM book_ratings ANTI JOIN book_users USING (user_id))
            AS unknown_user,
        (SELECT count(isbn) FROM book_ratings ANTI JOIN books USING (isbn)) AS unknown_book,
        count(user_id || ' ' || isbn) - count(DISTINCT user_id || ' ' || isbn) AS repeated_key
    FROM book_ratings
    UNION ALL BY NAME
    SELECT 'book_users' AS table_name, count(*) AS n_rows, count(*) - count(user_id) AS null_user,
        count(user_id) - count(DISTINCT user_id) AS repeated_key
    FROM book_users
    UNION ALL BY NAME
    SELECT 'books' AS table_name, count(*) AS n_rows, count(*) - count(isbn) AS null_isbn,
        count(*) - count(book_title) AS null_title,
        count(isbn) - count(DISTINCT isbn) AS repeated_key,
        count(isbn) FILTER (n_titles > 1) AS conflicting_title
    FROM (SELECT *, count(DISTINCT book_title) OVER (PARTITION BY isbn) AS n_titles FROM books)
)
SELECT table_name, check_name, n_rows, n_failed
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME check_name VALUE n_failed)
"""

FILTERED_TABLE_RECONCILIATION = """
WITH r AS (
    SELECT user_id, isbn, count(*) AS n, max(book_rating) AS best FROM book_ratings GROUP BY ALL
),
f AS (SELECT user_id, isbn, count(*) AS n FROM filtered_ratings GROUP BY ALL)
SELECT CASE WHEN r.n IS NULL THEN 'absent' WHEN best > 0 THEN 'rated' ELSE 'unrated' END
        AS raw_state,
    f.n IS NOT NULL AS in_filtered, count(*) AS n_pairs,
    count(DISTINCT coalesce(r.user_id, f.user_id)) AS n_users,
    count(DISTINCT coalesce(r.isbn, f.isbn)) AS n_books,
    coalesce(sum(r.n), 0)::BIGINT AS raw_rows, coalesce(sum(f.n), 0)::BIGINT AS filtered_rows
FROM r FULL JOIN f
    ON r.user_id IS NOT DISTINCT FROM f.user_id AND r.isbn IS NOT DISTINCT FROM f.isbn
GROUP BY ALL
"""

_REPAIRED_ISBNS = """kept AS (
    SELECT isbn, upper(regexp_replace(isbn, '[^0-9xX]', '', 'g')) AS code
    FROM (SELECT isbn FROM book_ratings UNION SELECT isbn FROM books)
),
candidates AS (
    SELECT isbn, unnest(CASE
        WHEN regexp_full_match(code, '978[0-9]{10}')
            AND list_sum([(ascii(code[i]) - 48) * (3 - i % 2 * 2) FOR i IN range(1, 14)]) % 10 = 0
            THEN [code[4:12] || c FOR c IN string_split('0123456789X', '')]
        WHEN length(code) BETWEEN 7 AND 9 THEN [lpad(code, 10, '0')]
        ELSE [code] END) AS code
    FROM kept
),
repaired AS (
    SELECT * FROM candidates
    WHERE regexp_full_match(code, '[0-9]{9}[0-9X]') AND list_sum(
        [if(code[i] = 'X', 10, ascii(code[i]) - 48) * (11 - i) FOR i IN range(1, 11)]) % 11 = 0
)"""

PUBLISH_CLEAN_DATABASE = f"""
WITH {_REPAIRED_ISBNS},
checked AS (
    SELECT user_id, code, book_rating, CASE
        WHEN (user_id IN (SELECT user_id FROM book_users)) IS NOT TRUE THEN 'unknown_user'
        WHEN (code IN (SELECT code FROM repaired JOIN books USING (isbn))) IS NOT TRUE
            THEN 'unknown_book'
        WHEN (book_rating BETWEEN 0 AND 10) IS NOT TRUE THEN 'bad_rating' END AS fault
    FROM book_ratings LEFT JOIN repaired USING (isbn)
)
SELECT user_id, code AS isbn, book_rating, coalesce(fault, if(
    row_number() OVER (PARTITION BY user_id, code, fault ORDER BY book_rating DESC) = 1,
    'kept', 'repeated')) AS status
FROM checked
"""

ISBN_REPAIR = f"""
WITH {_REPAIRED_ISBNS}
SELECT isbn, n_rows, code AS repaired_isbn,
    coalesce(isbn IN (SELECT isbn FROM books), false) AS listed_before,
    coalesce(code IN (SELECT code FROM repaired JOIN books USING (isbn)), false) AS listed_after
FROM (SELECT isbn, count(*) AS n_rows FROM book_ratings WHERE isbn IS NOT NULL GROUP BY isbn)
LEFT JOIN repaired USING (isbn)
"""

RATINGS_UPSERT = f"""
WITH {LATEST_RATING_EVENTS}
SELECT user_id, isbn, book_rating, event_id, rated_at FROM standing WHERE event_type = 'rate'
UNION ALL
SELECT user_id, isbn, max(book_rating), NULL, NULL
FROM book_ratings ANTI JOIN standing USING (user_id, isbn)
WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND book_rating IS NOT NULL
GROUP BY user_id, isbn
"""
