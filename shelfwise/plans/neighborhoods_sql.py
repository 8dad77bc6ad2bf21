"""Brute-force DuckDB reference queries for the neighborhood jobs."""

from shelfwise.plans.inputs_sql import CLEANED_RATINGS, NEW_RATINGS

BOOKS_READ_TOGETHER = f"""
WITH {CLEANED_RATINGS},
counted AS (SELECT *, count(*) OVER (PARTITION BY isbn) AS n FROM cleaned)
SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, count(*) AS n_both, n_both / a.n AS confidence_ab,
    n_both / b.n AS confidence_ba,
    n_both * (SELECT count(DISTINCT user_id) FROM cleaned) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.isbn < b.isbn
GROUP BY a.isbn, b.isbn, a.n, b.n HAVING n_both >= 5
"""

BOOK_NEIGHBORS = f"""
WITH {CLEANED_RATINGS},
measured AS (SELECT *, sqrt(sum(pow(rating, 2)) OVER (PARTITION BY isbn)) AS length FROM cleaned),
cosines AS (
    SELECT a.isbn, b.isbn AS neighbor_isbn, count(*) AS n_common,
        sum(a.rating::DOUBLE * b.rating) / (max(a.length) * max(b.length)) AS similarity
    FROM measured a JOIN measured b ON a.user_id = b.user_id AND a.isbn <> b.isbn
    GROUP BY ALL HAVING n_common >= 3
)
SELECT isbn, row_number() OVER nearest::INT AS place, neighbor_isbn, n_common, similarity
FROM cosines
WINDOW nearest AS (PARTITION BY isbn ORDER BY round(similarity, 9) DESC, neighbor_isbn)
QUALIFY place <= 20
"""

USER_NEIGHBORS = f"""
WITH {CLEANED_RATINGS},
correlations AS (
    SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n_common,
        corr(a.rating, b.rating) AS similarity
    FROM cleaned a JOIN cleaned b ON a.isbn = b.isbn AND a.user_id <> b.user_id
    GROUP BY ALL
    HAVING n_common >= 5 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
)
SELECT user_id, row_number() OVER nearest::INT AS place, neighbor_id, n_common, similarity
FROM correlations WHERE round(similarity, 9) > 0
WINDOW nearest AS (
    PARTITION BY user_id ORDER BY round(similarity, 9) DESC, n_common DESC, neighbor_id
)
QUALIFY place <= 20
"""

ITEM_BASED_RECOMMENDATIONS = f"""
WITH {CLEANED_RATINGS},
contributions AS (
    SELECT user_id, neighbor_isbn AS isbn, isbn AS source, rating * similarity AS part
    FROM cleaned JOIN ({BOOK_NEIGHBORS}) USING (isbn)
),
totals AS (
    SELECT user_id, isbn, sum(part) AS score,
        first(source ORDER BY round(part, 9) DESC, source) AS because_isbn
    FROM contributions ANTI JOIN book_ratings USING (user_id, isbn) GROUP BY ALL
)
SELECT user_id, row_number() OVER list::INT AS place, isbn, score, because_isbn FROM totals
WINDOW list AS (PARTITION BY user_id ORDER BY round(score, 9) DESC, isbn)
QUALIFY place <= 10
"""

USER_BASED_PREDICTIONS = f"""
WITH {CLEANED_RATINGS}, {NEW_RATINGS},
means AS (SELECT user_id, avg(rating) AS mean FROM cleaned GROUP BY user_id),
opinions AS (
    SELECT n.user_id, c.isbn, similarity, c.rating - m.mean AS lean
    FROM ({USER_NEIGHBORS}) n
    JOIN cleaned c ON c.user_id = neighbor_id JOIN means m ON m.user_id = neighbor_id
)
SELECT event_id, user_id, isbn, rating::FLOAT AS rating, count(lean) AS n_neighbors,
    max(mean) + coalesce(sum(similarity * lean) / sum(similarity), 0) AS prediction
FROM new_ratings JOIN means USING (user_id) LEFT JOIN opinions USING (user_id, isbn)
GROUP BY ALL
"""

ITEM_BASED_PREDICTIONS = f"""
WITH {CLEANED_RATINGS}, {NEW_RATINGS},
means AS (SELECT isbn, avg(rating) AS mean FROM cleaned GROUP BY isbn),
opinions AS (
    SELECT c.user_id, n.isbn, similarity, c.rating - m.mean AS lean
    FROM ({BOOK_NEIGHBORS}) n
    JOIN cleaned c ON c.isbn = neighbor_isbn JOIN means m ON m.isbn = neighbor_isbn
)
SELECT event_id, user_id, isbn, rating::FLOAT AS rating, count(lean) AS n_neighbors,
    max(mean) + coalesce(sum(similarity * lean) / sum(similarity), 0) AS prediction
FROM new_ratings JOIN means USING (isbn) LEFT JOIN opinions USING (user_id, isbn)
GROUP BY ALL
"""

ALL_SIMILAR_SHELVES = """
WITH shelves AS (
    SELECT user_id, isbn, count(*) OVER (PARTITION BY user_id) AS n
    FROM book_ratings WHERE user_id IS NOT NULL AND isbn IS NOT NULL
    GROUP BY user_id, isbn QUALIFY n >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
    n_shared / (a.n + b.n - n_shared) AS jaccard
FROM shelves a JOIN shelves b ON a.isbn = b.isbn AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n HAVING jaccard >= 0.5
"""
