"""DuckDB reference queries for the profiling jobs."""

TABLE_COUNTS = """
SELECT 1 AS place, 'users' AS label, count(*) AS n FROM book_users
UNION ALL SELECT 2, 'books', count(*) FROM books
UNION ALL SELECT 3, 'ratings', count(*) FROM filtered_ratings
"""

USER_ACTIVITY_HISTOGRAM = """
SELECT bin, count(*) AS n
FROM (SELECT count(*) AS bin FROM filtered_ratings GROUP BY user_id) GROUP BY bin
"""

BOOK_POPULARITY_HISTOGRAM = """
SELECT bin, count(*) AS n
FROM (SELECT count(*) AS bin FROM filtered_ratings GROUP BY isbn) GROUP BY bin
"""

TOP_BOOKS = """
SELECT isbn, book_title, count(*) AS n FROM filtered_ratings JOIN books USING (isbn)
GROUP BY ALL ORDER BY n DESC, book_title NULLS FIRST, isbn LIMIT 10
"""

TOP_USERS = """
SELECT user_id, count(*) AS n FROM filtered_ratings
GROUP BY ALL ORDER BY n DESC, user_id NULLS FIRST LIMIT 10
"""

PROFILE_REPORT = f"""
WITH lines AS (
    SELECT 'totals' AS section, place, label, n FROM ({TABLE_COUNTS})
    UNION ALL SELECT 'user_histogram', row_number() OVER (ORDER BY bin), bin::VARCHAR, n
    FROM ({USER_ACTIVITY_HISTOGRAM})
    UNION ALL SELECT 'book_histogram', row_number() OVER (ORDER BY bin), bin::VARCHAR, n
    FROM ({BOOK_POPULARITY_HISTOGRAM})
    UNION ALL
    SELECT 'top_books', row_number() OVER (ORDER BY n DESC, book_title NULLS FIRST), book_title, n
    FROM ({TOP_BOOKS})
    UNION ALL
    SELECT 'top_users', row_number() OVER (ORDER BY n DESC, user_id NULLS FIRST), user_id::TEXT, n
    FROM ({TOP_USERS})
)
SELECT section, place::INT AS place,
    translate(coalesce(label, ''), chr(13) || chr(10) || '|', '  ¦') AS label, n
FROM lines
"""

ACTIVITY_CONCENTRATION = """
WITH counts AS (
    SELECT 'user' AS kind, count(user_id) AS n FROM filtered_ratings GROUP BY user_id
    UNION ALL SELECT 'book', count(isbn) FROM filtered_ratings GROUP BY isbn
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n DESC) AS place,
        count(*) OVER (PARTITION BY kind) AS all_ids, sum(n) OVER (PARTITION BY kind) AS total
    FROM counts WHERE n > 0
)
SELECT kind, percentage::INT AS top_percent, count(*) AS n_ids, sum(n)::BIGINT AS n_ratings,
    min(n) AS min_count, sum(n) / max(total) AS rating_share
FROM ranked JOIN range(1, 101) t(percentage) ON place <= (percentage * all_ids + 99) // 100
GROUP BY ALL
"""
