"""DuckDB reference queries for the preparation jobs."""

from shelfwise.plans.inputs_sql import MAX_RATINGS, CLEANED_RATINGS, DICTIONARIES

PREPARE_RATINGS = f"""
WITH {DICTIONARIES}
SELECT user_id, isbn, user_index, book_index, rating::FLOAT AS rating
FROM cleaned JOIN user_dictionary USING (user_id) JOIN book_dictionary USING (isbn)
"""

EXTEND_ID_DICTIONARIES = f"""
WITH {CLEANED_RATINGS},
again AS (
    SELECT * FROM (
        SELECT user_id, isbn FROM best
        UNION SELECT user_id, isbn FROM rating_events WHERE event_type = 'rate' AND book_rating > 0
    )
    QUALIFY count(user_id) OVER (PARTITION BY user_id) >= 5
        AND count(isbn) OVER (PARTITION BY isbn) >= 5
),
uses AS (
    SELECT unnest(['user', 'book']) AS kind, unnest([user_id::VARCHAR, isbn]) AS id, is_new
    FROM (SELECT user_id, isbn, false AS is_new FROM cleaned UNION ALL SELECT *, true FROM again)
),
ids AS (
    SELECT kind, id, is_new, count(*) AS n FROM uses GROUP BY kind, id, is_new
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY is_new) = 1
)
SELECT kind, id,
    (row_number() OVER (PARTITION BY kind ORDER BY is_new, n DESC, id) - 1)::INT AS idx, is_new
FROM ids
"""

ENCODE_NEW_RATINGS = f"""
WITH {DICTIONARIES}
SELECT DISTINCT event_id, user_index, book_index, book_rating::FLOAT AS rating, CASE
    WHEN user_id IS NULL OR isbn IS NULL THEN 'null_id'
    WHEN user_index IS NULL THEN 'unseen_user'
    WHEN book_index IS NULL THEN 'unseen_book' ELSE 'encoded' END AS status
FROM rating_events LEFT JOIN user_dictionary USING (user_id) LEFT JOIN book_dictionary USING (isbn)
WHERE event_type = 'rate' AND book_rating > 0
"""

DEDUP_RATINGS = """
SELECT user_id, isbn, max(book_rating) AS rating, min(book_rating) AS lowest_rating,
    count(*) AS n_rows
FROM book_ratings WHERE book_rating > 0 GROUP BY ALL
"""

SUPPORTED_USERS_AND_BOOKS = f"""
WITH {CLEANED_RATINGS},
uses AS (
    SELECT unnest(['user', 'book']) AS kind, unnest([user_id::VARCHAR, isbn]) AS id, cleaned.rating
    FROM best LEFT JOIN cleaned USING (user_id, isbn)
)
SELECT kind, id, count(id) AS support, count(rating) AS n_kept
FROM uses GROUP BY ALL HAVING support >= 5
"""

CLEANING_FUNNEL = f"""
WITH {CLEANED_RATINGS},
stages(step, stage) AS (VALUES (0, 'raw'), (1, 'explicit'), (2, 'deduplicated'), (3, 'supported')),
survivors AS (
    SELECT *, count(*) OVER (PARTITION BY step, user_id) AS of_user,
        count(*) OVER (PARTITION BY step, isbn) AS of_book
    FROM (
        SELECT 0 AS step, * FROM book_ratings
        UNION ALL SELECT 1, * FROM book_ratings WHERE book_rating > 0
        UNION ALL SELECT 2, * FROM best
        UNION ALL SELECT 3, * FROM cleaned
    )
)
SELECT step, stage, count(of_user) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT isbn) AS n_books, count(DISTINCT user_id) FILTER (of_user < 5) AS n_thin_users,
    count(DISTINCT isbn) FILTER (of_book < 5) AS n_thin_books, avg(book_rating) AS mean_rating
FROM stages LEFT JOIN survivors USING (step) GROUP BY ALL
"""

SUPPORT_THRESHOLD_SWEEP = f"""
WITH {MAX_RATINGS},
counted AS (
    SELECT *, count(user_id) OVER (PARTITION BY user_id) AS of_user,
        count(isbn) OVER (PARTITION BY isbn) AS of_book
    FROM best
),
settings AS (
    SELECT min_user, unnest([1, 2, 5, 10, 25]) AS min_book
    FROM (SELECT unnest([1, 2, 5, 10, 25]) AS min_user)
)
SELECT min_user, min_book, count(isbn) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT isbn) AS n_books, n_ratings / nullif(n_users * n_books, 0) AS density
FROM settings LEFT JOIN counted ON of_user >= min_user AND of_book >= min_book
GROUP BY min_user, min_book
"""

INDEXED_CATALOG = f"""
WITH {DICTIONARIES}
SELECT isbn, book_title, book_index FROM books JOIN book_dictionary USING (isbn)
"""

FOLD_MEMBERSHIP = f"""
WITH {CLEANED_RATINGS},
dealt AS (SELECT user_id, row_number() OVER (PARTITION BY user_id) % 5 AS own FROM cleaned)
SELECT fold, if(fold = own, 'test', 'train') AS side, user_id, count(*) AS n_ratings
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM dealt) GROUP BY ALL
"""

RATING_MATRIX_SPARSE = """
SELECT user_id, isbn, avg(book_rating) AS rating FROM book_ratings
WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND book_rating IS NOT NULL GROUP BY ALL
"""

_BOOK_COLUMNS = ", ".join(
    f"coalesce(max(rating) FILTER (place = {rank}), 0) AS book_{rank}"
    for rank in range(1, 11)
)

RATING_MATRIX_WIDE = f"""
WITH cells AS ({RATING_MATRIX_SPARSE}),
places AS (
    SELECT isbn, row_number() OVER (ORDER BY count(*) DESC, isbn) AS place FROM cells GROUP BY isbn
)
SELECT user_id, {_BOOK_COLUMNS} FROM cells JOIN places USING (isbn) GROUP BY user_id
"""
