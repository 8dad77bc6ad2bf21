"""DuckDB SQL queries that define the expected results of the serving jobs."""

from shelfwise.plans.inputs_sql import RATED_PAIRS, SCORES, TITLES, TOP_TEN

RECOMMEND_TOP_N = f"""
WITH {TOP_TEN}, {TITLES}
SELECT model_name, user_id, place, isbn, score, coalesce(title, 'Unknown') AS title
FROM top_ten SEMI JOIN rec_requests USING (model_name, user_id) LEFT JOIN titles USING (isbn)
"""

_TITLE_COLUMNS = ", ".join(
    f"max(coalesce(substr(title, 1, 12), 'Unknown')) FILTER (place = {place}) AS book_{place}"
    for place in range(1, 11)
)

RECOMMENDATION_GRID = f"""
WITH {TOP_TEN}, {TITLES}
SELECT model_name, user_id, {_TITLE_COLUMNS}
FROM top_ten SEMI JOIN rec_requests USING (user_id) LEFT JOIN titles USING (isbn)
GROUP BY model_name, user_id
"""

RECOMMEND_UNSEEN_BOOKS = f"""
WITH {SCORES}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, isbn)::INT AS place,
    isbn, score
FROM scores ANTI JOIN book_ratings USING (user_id, isbn)
WHERE model_name = 'ibcf' QUALIFY place <= 10
"""

COLD_START_RECOMMENDATIONS = f"""
WITH {RATED_PAIRS}, {TITLES},
cold AS (
    SELECT user_id, count(isbn) AS n_seen
    FROM (SELECT user_id FROM rec_requests EXCEPT SELECT user_id FROM user_factors)
    LEFT JOIN book_ratings USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id
),
popular AS (
    SELECT isbn, count(*) AS n_raters, row_number() OVER (ORDER BY count(*) DESC, isbn) AS rank
    FROM pairs GROUP BY isbn
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rank)::INT AS place, isbn,
    n_raters, coalesce(title, 'Unknown') AS title
FROM (SELECT * FROM cold JOIN popular ON rank <= n_seen + 10)
ANTI JOIN book_ratings USING (user_id, isbn) LEFT JOIN titles USING (isbn)
QUALIFY place <= 10
"""

SIMILAR_BOOKS_BY_FACTORS = """
WITH vectors AS (
    SELECT isbn, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS length
    FROM book_factors WHERE model_name = 'ibcf' AND length > 0
),
cosines AS (
    SELECT a.isbn, b.isbn AS similar_isbn,
        list_dot_product(a.v, b.v) / (a.length * b.length) AS similarity
    FROM vectors a JOIN vectors b ON a.isbn <> b.isbn
)
SELECT isbn, row_number() OVER nearest::INT AS place, similar_isbn, similarity FROM cosines
WINDOW nearest AS (PARTITION BY isbn ORDER BY round(similarity, 9) DESC, similar_isbn)
QUALIFY place <= 10
"""
