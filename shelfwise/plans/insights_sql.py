"""DuckDB reference queries for the summary jobs."""

from shelfwise.plans.inputs_sql import RATED_PAIRS, TITLES

RATINGS_WITH_TITLES = """
SELECT user_id, isbn, book_title,
    translate(coalesce(book_title, ''), chr(13) || chr(10) || '|', '  ¦') AS label,
    coalesce(substr(book_title, 1, 12), 'Unknown') AS short_title
FROM filtered_ratings JOIN books USING (isbn)
"""

BOOK_RATING_SUMMARY = f"""
WITH {RATED_PAIRS}, {TITLES}
SELECT isbn, coalesce(min(title), 'Unknown') AS title, count(*) AS n_ratings,
    avg(rating) AS mean_rating, median(rating) AS median_rating,
    stddev_pop(rating) AS stddev_rating,
    (sum(rating) + 5 * (SELECT avg(rating) FROM pairs)) / (count(*) + 5) AS damped_mean
FROM pairs LEFT JOIN titles USING (isbn) GROUP BY isbn
"""

USER_RATING_PROFILE = f"""
WITH {RATED_PAIRS},
compared AS (
    SELECT *, (sum(rating) OVER book - rating) / nullif(count(*) OVER book - 1, 0) AS peers
    FROM pairs WINDOW book AS (PARTITION BY isbn)
),
users AS (
    SELECT * FROM (SELECT DISTINCT user_id, true AS listed FROM book_users)
    FULL JOIN (SELECT user_id, count(DISTINCT isbn) AS n FROM book_ratings GROUP BY ALL)
    USING (user_id)
)
SELECT user_id, coalesce(listed, false) AS registered, coalesce(n, 0) AS n_books,
    count(rating) AS n_rated, avg(rating) AS mean_rating, min(rating) AS lowest_rating,
    max(rating) AS highest_rating, avg(peers) AS peer_mean
FROM users LEFT JOIN compared USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""

TOP_BOOKS_BY_COUNTRY = f"""
WITH {RATED_PAIRS}, {TITLES},
countries AS (
    SELECT user_id, min(nullif(lower(trim(string_split(location, ',')[-1], ' ')), '')) AS country
    FROM book_users WHERE contains(location, ',') GROUP BY user_id HAVING country IS NOT NULL
)
SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, isbn)::INT AS place, isbn,
    coalesce(min(title), 'Unknown') AS title, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM pairs JOIN countries USING (user_id) LEFT JOIN titles USING (isbn)
GROUP BY country, isbn QUALIFY place <= 10
"""

RATINGS_BY_AGE_AND_DECADE = f"""
WITH {RATED_PAIRS},
ages AS (SELECT user_id, min(age) AS age FROM book_users WHERE age BETWEEN 5 AND 109 GROUP BY ALL),
years AS (
    SELECT isbn, min(year_of_publication)::INT AS year FROM books
    WHERE regexp_full_match(year_of_publication, '[0-9]{{4}}')
        AND year_of_publication BETWEEN '1450' AND '2025'
    GROUP BY isbn
),
placed AS (
    SELECT *, coalesce((age // 10 * 10)::VARCHAR, 'unknown') AS a,
        coalesce((year // 10 * 10)::VARCHAR, 'unknown') AS d
    FROM pairs LEFT JOIN ages USING (user_id) LEFT JOIN years USING (isbn)
)
SELECT coalesce(a, 'all') AS age_band, coalesce(d, 'all') AS decade, count(*) AS n_ratings,
    count(DISTINCT user_id) AS n_users, count(DISTINCT isbn) AS n_books, avg(rating) AS mean_rating
FROM placed GROUP BY CUBE (a, d)
"""

_NORMALIZED_NAMES = """names AS (
    SELECT isbn, nullif(lower(regexp_replace(trim(book_title, ' '), ' +', ' ', 'g')), '') AS title,
        nullif(lower(regexp_replace(trim(book_author, ' '), ' +', ' ', 'g')), '') AS author
    FROM books WHERE isbn IS NOT NULL
)"""

AUTHOR_RATING_SUMMARY = f"""
WITH {RATED_PAIRS}, {_NORMALIZED_NAMES},
authors AS (SELECT isbn, min(author) AS author FROM names WHERE author IS NOT NULL GROUP BY isbn),
counted AS (SELECT *, count(*) OVER (PARTITION BY isbn) AS n FROM pairs)
SELECT author, count(DISTINCT isbn) AS n_books, count(rating) AS n_ratings,
    count(DISTINCT user_id) AS n_readers, avg(rating) AS mean_rating,
    first(isbn ORDER BY n DESC, isbn) FILTER (n > 0) AS top_isbn
FROM authors LEFT JOIN counted USING (isbn) GROUP BY author
"""

EDITION_ROLLUP = f"""
WITH {RATED_PAIRS}, {_NORMALIZED_NAMES},
editions AS (
    SELECT isbn, min(isbn) OVER same AS work_isbn, count(*) OVER same AS n_editions
    FROM (
        SELECT * FROM names WHERE title IS NOT NULL AND author IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY title, author) = 1
    )
    WINDOW same AS (PARTITION BY title, author)
),
readers AS (
    SELECT work_isbn, n_editions, user_id, count(rating) AS n, max(rating) AS highest
    FROM editions LEFT JOIN pairs USING (isbn) GROUP BY ALL
)
SELECT work_isbn, n_editions, sum(n)::BIGINT AS n_ratings, count(user_id) AS n_readers,
    avg(highest) AS mean_rating
FROM readers GROUP BY ALL
"""
