"""DuckDB SQL reference queries for the evaluation jobs."""

from shelfwise.plans.inputs_sql import (
    NEW_RATINGS,
    PREDICTIONS,
    RATED_PAIRS,
    SCORES,
    TOP_TEN,
)

PREDICT_RATINGS = f"""
WITH {PREDICTIONS}
SELECT model_name, event_id, user_id, isbn, rating::FLOAT AS rating, prediction,
    square AS squared_error
FROM predictions
"""

RMSE_OVERALL = f"""
WITH {PREDICTIONS},
known AS (
    SELECT model_name, count(event_id) AS n
    FROM user_factors LEFT JOIN new_ratings USING (user_id) GROUP BY model_name
)
SELECT model_name, (SELECT count(*) FROM new_ratings) AS n_test,
    (SELECT count(*) FROM new_ratings) - n AS n_cold_user, n - count(square) AS n_cold_book,
    count(square) AS n_scored, sqrt(avg(square)) AS rmse, avg(abs(rating - prediction)) AS mae
FROM known LEFT JOIN predictions USING (model_name) GROUP BY model_name, n
"""

RMSE_PER_USER = f"""
WITH {PREDICTIONS}
SELECT model_name, user_id, count(*) AS n_scored, sqrt(avg(square)) AS rmse
FROM predictions GROUP BY ALL
"""

RMSE_HISTOGRAM = f"""
WITH {PREDICTIONS},
errors AS (
    SELECT model_name, round(sqrt(avg(square)), 9) AS rmse FROM predictions
    GROUP BY model_name, user_id, date_trunc('week', make_timestamp(epoch_us(received_at)))
),
bins AS (
    SELECT model_name, unnest(range(20))::INT AS bin
    FROM (SELECT DISTINCT model_name FROM user_factors)
)
SELECT bins.model_name, bin, bin / 4 AS bin_start, count(rmse) AS n
FROM bins LEFT JOIN errors ON bins.model_name = errors.model_name
    AND (rmse >= bin / 4 AND rmse < (bin + 1) / 4 OR bin = 19 AND rmse = 5)
GROUP BY ALL
"""

ERROR_BY_USER_ACTIVITY = f"""
WITH {PREDICTIONS}, {RATED_PAIRS},
errors AS (
    SELECT model_name, user_id, count(*) AS n, sum(square) AS squares, sqrt(avg(square)) AS own,
        rank() OVER (PARTITION BY user_id ORDER BY round(sqrt(avg(square)), 9)) AS place
    FROM predictions GROUP BY model_name, user_id
),
activity AS (SELECT user_id, pow(2, floor(log2(count(*)))) AS level FROM pairs GROUP BY user_id)
SELECT model_name, coalesce(level, 0)::BIGINT AS activity_floor, count(*) AS n_users,
    sum(n)::BIGINT AS n_scored, sqrt(sum(squares) / sum(n)) AS rmse, avg(own) AS mean_user_rmse,
    count(*) FILTER (place = 1) AS n_best
FROM errors LEFT JOIN activity USING (user_id) GROUP BY ALL
"""

PREDICTION_CALIBRATION = f"""
WITH {PREDICTIONS}
SELECT model_name, greatest(0, least(10, floor(prediction)))::INT AS band, count(*) AS n_scored,
    avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, sqrt(avg(square)) AS rmse,
    sqrt(avg(pow(rating - greatest(1, least(10, prediction)), 2))) AS clipped_rmse
FROM predictions GROUP BY ALL
"""

BASELINE_ERRORS = f"""
WITH {NEW_RATINGS}, {RATED_PAIRS},
means AS (
    SELECT rating, of_user, of_book, (SELECT avg(rating) FROM pairs) AS overall FROM new_ratings
    LEFT JOIN (SELECT user_id, avg(rating) AS of_user FROM pairs GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT isbn, avg(rating) AS of_book FROM pairs GROUP BY ALL) USING (isbn)
),
predictors(predictor, by_user, by_book) AS (
    VALUES ('global_mean', false, false), ('user_mean', true, false),
        ('book_mean', false, true), ('user_plus_book', true, true)
),
errors AS (
    SELECT predictor, rating, by_user AND of_user IS NULL OR by_book AND of_book IS NULL AS cold,
        rating - overall - if(by_user, coalesce(of_user - overall, 0), 0)
            - if(by_book, coalesce(of_book - overall, 0), 0) AS miss
    FROM predictors LEFT JOIN means ON true
)
SELECT predictor, count(rating) AS n_test, count(rating) FILTER (cold) AS n_fallback,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors GROUP BY predictor
"""

MODEL_BLEND = f"""
WITH {PREDICTIONS},
paired AS (
    SELECT a.rating::DOUBLE AS r, a.prediction AS x, b.prediction AS y,
        a.received_at < TIMESTAMPTZ '2025-03-15 00:00:00+00' AS early
    FROM predictions a JOIN predictions b USING (event_id)
    WHERE a.model_name = 'ubcf' AND b.model_name = 'ibcf'
),
fit AS (
    SELECT count(*) AS n_fit,
        if(abs(corr(x, y)) < 1 - 5e-13, 1 - pow(corr(x, y), 2), NULL) AS apart,
        (regr_slope(r, x) - regr_slope(r, y) * regr_slope(y, x)) / apart AS ubcf_weight,
        (regr_slope(r, y) - regr_slope(r, x) * regr_slope(x, y)) / apart AS ibcf_weight,
        avg(r) - ubcf_weight * avg(x) - ibcf_weight * avg(y) AS intercept
    FROM paired WHERE early
)
SELECT n_fit, count(r) AS n_test, intercept, ubcf_weight, ibcf_weight,
    sqrt(avg(pow(r - x, 2))) AS ubcf_rmse, sqrt(avg(pow(r - y, 2))) AS ibcf_rmse,
    sqrt(avg(pow(r - intercept - ubcf_weight * x - ibcf_weight * y, 2))) AS blend_rmse
FROM fit LEFT JOIN paired ON NOT early GROUP BY n_fit, intercept, ubcf_weight, ibcf_weight
"""

RANKING_QUALITY = f"""
WITH {SCORES},
liked AS (
    SELECT DISTINCT user_id, isbn, 1 AS hit
    FROM rating_events WHERE event_type = 'rate' AND book_rating >= 8
),
readers AS (SELECT isbn, count(DISTINCT user_id) AS n FROM book_ratings GROUP BY isbn),
candidates AS (
    SELECT model_name, user_id, isbn, hit, unnest(['factors', 'popularity']) AS ranker,
        unnest([score, coalesce(n, 0)]) AS merit
    FROM (SELECT * FROM scores WHERE user_id IN (SELECT user_id FROM liked))
    ANTI JOIN book_ratings USING (user_id, isbn)
    LEFT JOIN liked USING (user_id, isbn) LEFT JOIN readers USING (isbn)
),
relevant AS (
    SELECT *, row_number() OVER list AS place FROM candidates
    WINDOW list AS (PARTITION BY model_name, ranker, user_id ORDER BY merit DESC, isbn)
    QUALIFY hit = 1
),
users AS (
    SELECT model_name, ranker, count(*) AS r, count(*) FILTER (place <= 10) AS hits,
        sum(if(place <= 10, 1 / log2(place + 1), 0)) AS gain
    FROM relevant GROUP BY model_name, ranker, user_id
)
SELECT model_name, ranker, count(*) AS n_users, avg(hits / 10) AS precision_at_10,
    avg(hits / r) AS recall_at_10, avg(least(hits, 1)) AS hit_rate,
    avg(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(r, 10))])) AS ndcg_at_10
FROM users GROUP BY model_name, ranker
"""

RECOMMENDATION_COVERAGE = f"""
WITH {TOP_TEN},
exposures AS (
    SELECT model_name, isbn, count(user_id) AS exposure,
        row_number() OVER (PARTITION BY model_name ORDER BY count(user_id)) AS i,
        count(*) OVER (PARTITION BY model_name) AS n_books
    FROM book_factors LEFT JOIN top_ten USING (model_name, isbn) GROUP BY model_name, isbn
)
SELECT model_name, n_users, n_books, count(*) FILTER (exposure > 0) AS n_recommended,
    n_recommended / n_books AS coverage,
    sum((2 * i - n_books - 1) * exposure) / (n_books * sum(exposure)) AS gini,
    sum(exposure * coalesce(n_rows, 0)) / sum(exposure) AS mean_popularity
FROM exposures
JOIN (SELECT model_name, count(*) AS n_users FROM user_factors GROUP BY ALL) USING (model_name)
LEFT JOIN (SELECT isbn, count(*) AS n_rows FROM book_ratings GROUP BY ALL) USING (isbn)
GROUP BY model_name, n_users, n_books
"""

MODEL_LIST_OVERLAP = f"""
WITH {TOP_TEN},
shared AS (
    SELECT user_id, isbn, a.place = 1 AND b.place = 1 AS same_first
    FROM top_ten a JOIN top_ten b USING (user_id, isbn)
    WHERE a.model_name = 'ubcf' AND b.model_name = 'ibcf'
),
users AS (
    SELECT user_id, count(isbn) AS size, bool_or(same_first) AS same_first
    FROM (SELECT user_id FROM user_factors GROUP BY user_id HAVING count(*) = 2)
    LEFT JOIN shared USING (user_id) GROUP BY user_id
)
SELECT size::INT AS n_shared, count(user_id) AS n_users,
    count(*) FILTER (same_first) AS n_same_first
FROM range(11) t(size) LEFT JOIN users USING (size) GROUP BY ALL
"""
