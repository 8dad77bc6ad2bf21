"""Common table expressions (CTEs) shared by the DuckDB SQL reference queries."""

MAX_RATINGS = """best AS (
    SELECT user_id, isbn, max(book_rating) AS rating
    FROM book_ratings WHERE book_rating > 0 GROUP BY ALL
)"""

RATED_PAIRS = f"""{MAX_RATINGS},
pairs AS (SELECT * FROM best WHERE user_id IS NOT NULL AND isbn IS NOT NULL)"""

CLEANED_RATINGS = f"""{MAX_RATINGS},
cleaned AS (
    SELECT * FROM best
    QUALIFY count(user_id) OVER (PARTITION BY user_id) >= 5
        AND count(isbn) OVER (PARTITION BY isbn) >= 5
)"""

DICTIONARIES = f"""{CLEANED_RATINGS},
user_dictionary AS (
    SELECT user_id,
        (row_number() OVER (ORDER BY count(*) DESC, user_id::VARCHAR) - 1)::INT AS user_index
    FROM cleaned GROUP BY user_id
),
book_dictionary AS (
    SELECT isbn, (row_number() OVER (ORDER BY count(*) DESC, isbn) - 1)::INT AS book_index
    FROM cleaned GROUP BY isbn
)"""

TITLES = "titles AS (SELECT isbn, min(book_title) AS title FROM books GROUP BY isbn)"

NEW_RATINGS = """new_ratings AS (
    SELECT DISTINCT event_id, user_id, isbn, book_rating AS rating, rated_at, received_at
    FROM rating_events
    WHERE event_type = 'rate' AND book_rating > 0 AND user_id IS NOT NULL AND isbn IS NOT NULL
)"""

LATEST_RATING_EVENTS = """standing AS (
    SELECT * FROM rating_events
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND rated_at IS NOT NULL
        AND (event_type = 'remove' OR event_type = 'rate' AND book_rating IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY rated_at DESC, event_id DESC) = 1
)"""

DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[])"

PREDICTIONS = f"""{NEW_RATINGS},
predictions AS (
    SELECT model_name, r.*, {DOT_PRODUCT} AS prediction, pow(rating - prediction, 2) AS square
    FROM new_ratings r
    JOIN user_factors u USING (user_id) JOIN book_factors b USING (model_name, isbn)
)"""

SCORES = f"""scores AS (
    SELECT model_name, user_id, isbn, {DOT_PRODUCT} AS score
    FROM user_factors u JOIN book_factors b USING (model_name)
)"""

TOP_TEN = f"""{SCORES},
top_ten AS (
    SELECT *,
        row_number() OVER (PARTITION BY model_name, user_id ORDER BY score DESC, isbn)::INT AS place
    FROM scores QUALIFY place <= 10
)"""
