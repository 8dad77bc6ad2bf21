"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from shelfwise.plans.inputs_sql import (
    NEW_RATINGS,
    PREDICTIONS,
    RATED_PAIRS,
    LATEST_RATING_EVENTS,
    TITLES,
    TOP_TEN,
)

_RATED_DAY = "make_timestamp(epoch_us(rated_at))::DATE"

STREAM_INGEST_RATINGS = """
SELECT DISTINCT event_id, user_id, isbn, book_rating, event_type,
    make_timestamp(epoch_us(received_at))::DATE AS received_day, CASE
    WHEN event_type IS NULL OR event_type NOT IN ('rate', 'remove') THEN 'unknown_type'
    WHEN user_id IS NULL OR isbn IS NULL OR rated_at IS NULL THEN 'missing_field'
    WHEN event_type = 'rate' AND coalesce(book_rating, -1) NOT BETWEEN 0 AND 10 THEN 'bad_rating'
    ELSE 'accepted' END AS status
FROM rating_events
"""

STREAM_BOOK_AVERAGES = f"""
WITH {LATEST_RATING_EVENTS}
SELECT isbn, count(*) AS n_ratings, avg(book_rating) AS mean_rating
FROM standing WHERE event_type = 'rate' AND book_rating > 0 GROUP BY isbn
"""

STREAM_PROFILE_HISTOGRAMS = f"""
WITH {NEW_RATINGS}
SELECT kind, bin, count(*) AS n FROM (
    SELECT 'user' AS kind, count(*) AS bin FROM new_ratings GROUP BY user_id
    UNION ALL SELECT 'book', count(*) FROM new_ratings GROUP BY isbn
) GROUP BY ALL
"""

STREAM_DAILY_TOP_BOOKS = f"""
WITH {NEW_RATINGS}, {TITLES},
days AS (
    SELECT {_RATED_DAY} AS rated_day, isbn, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM new_ratings WHERE rated_at IS NOT NULL GROUP BY ALL
)
SELECT rated_day,
    row_number() OVER (PARTITION BY rated_day ORDER BY n_ratings DESC, isbn)::INT AS place,
    isbn, coalesce(title, 'Unknown') AS title, n_ratings, mean_rating
FROM days LEFT JOIN titles USING (isbn) QUALIFY place <= 10
"""

STREAM_MODEL_ERROR = f"""
WITH {PREDICTIONS},
windows AS (
    SELECT event_id, {_RATED_DAY} - unnest(range(7))::INT AS window_start
    FROM new_ratings WHERE rated_at IS NOT NULL
),
watched AS (
    SELECT *, unnest((SELECT list(DISTINCT model_name) FROM user_factors)) AS model_name
    FROM windows
)
SELECT model_name, window_start, count(*) AS n_ratings, count(square) AS n_scored,
    sqrt(avg(square)) AS rmse
FROM watched LEFT JOIN predictions USING (model_name, event_id) GROUP BY ALL
"""

STREAM_SUPPORT_REACHED = f"""
WITH {NEW_RATINGS}, {RATED_PAIRS},
timeline AS (
    SELECT user_id, isbn, min(rated_at) AS rated_at
    FROM new_ratings ANTI JOIN pairs USING (user_id, isbn) WHERE rated_at IS NOT NULL GROUP BY ALL
    UNION ALL SELECT user_id, isbn, NULL FROM pairs
),
uses AS (
    SELECT unnest(['user', 'book']) AS kind, unnest([user_id::VARCHAR, isbn]) AS id, rated_at
    FROM timeline
)
SELECT kind, id, count(*) FILTER (rated_at IS NULL) OVER (PARTITION BY kind, id) AS n_before,
    rated_at AS reached_at
FROM uses
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY rated_at NULLS FIRST) = 5
    AND n_before < 5
"""

STREAM_SERVE_REQUESTS = f"""
WITH {TOP_TEN},
lists AS (SELECT model_name, user_id, list(isbn ORDER BY place) AS best FROM top_ten GROUP BY ALL)
SELECT DISTINCT request_id, user_id, model_name, CASE
    WHEN model_name IS NULL OR model_name NOT IN (SELECT model_name FROM book_factors)
        THEN 'unknown_model'
    WHEN best IS NULL THEN 'unknown_user' ELSE 'served' END AS status,
    coalesce(best, []) AS isbns
FROM rec_requests LEFT JOIN lists USING (model_name, user_id)
"""

STREAM_REQUEST_FOLLOWUPS = f"""
WITH {NEW_RATINGS}
SELECT request_id, q.user_id, model_name, count(rating) AS n_ratings, avg(rating) AS mean_rating,
    min(rated_at) AS first_rated_at
FROM (SELECT DISTINCT * FROM rec_requests WHERE user_id IS NOT NULL AND requested_at IS NOT NULL) q
LEFT JOIN new_ratings r ON q.user_id = r.user_id
    AND rated_at >= requested_at AND rated_at < requested_at + INTERVAL 24 HOURS
GROUP BY ALL
"""
