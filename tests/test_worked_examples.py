"""Test evaluation, summary and audit jobs against hand-computed results on a small dataset."""

from datetime import UTC, datetime
from math import log2, sqrt

import pytest
from shelfwise.plans import evaluation, insights, loading
from tests.support import collect_sorted_rows, write_table

EARLY, LATE = (datetime(2025, 3, day, tzinfo=UTC) for day in (14, 15))

# "ubcf" predicts n for user 1 and book n, and 2n for user 2. "ibcf" predicts 13 - n for both.
EXAMPLE_TABLES = {
    "user_factors": [
        (1, "ubcf", [1]),
        (2, "ubcf", [2]),
        (1, "ibcf", [1]),
        (2, "ibcf", [1]),
    ],
    "book_factors": [
        (f"b{n:02d}", model, [weight])
        for n in range(1, 13)
        for model, weight in (("ubcf", n), ("ibcf", 13 - n))
    ],
    # The five rated pairs have a mean of 6.
    "book_ratings": [
        *[(1, "b12", 10), (1, "b12", 6), (1, "b11", 4), (1, "b10", 7)],
        *[(2, "b12", 0), (3, "b12", 8), (3, "b05", 1)],
    ],
    # Absolute errors on the first four ratings: 1, 1, 2, 14 for "ubcf" and 4, 8, 2, 9 for "ibcf".
    "rating_events": [
        (1, 1, "b08", 9, "rate", EARLY, EARLY),
        (2, 1, "b02", 3, "rate", EARLY, EARLY),
        (3, 2, "b03", 8, "rate", EARLY, EARLY),
        (4, 2, "b12", 10, "rate", EARLY, LATE),
        (5, 9, "b05", 5, "rate", LATE, LATE),
        (6, 1, "new", 6, "rate", LATE, LATE),
        (1, 1, "b08", 9, "rate", EARLY, EARLY),
        (7, 1, "b07", 9, "remove", LATE, LATE),
    ],
    "filtered_ratings": [(1, "b12"), (1, "b12"), (2, "b12"), (4, "b01")],
    "book_users": [(1,), (1,), (2,), (4,), (None,)],
    "books": [("b12", "Twelve"), ("b12", "Dozen"), ("b11", None), (None, "Lost")],
}


def expected_ranking_metrics(*ranks):
    """Return the metrics for two users, each with one relevant book at the given rank."""
    return 2, 0.1, 1, 1, sum(1 / log2(rank + 1) for rank in ranks) / 2


EXPECTED_RESULTS = {
    evaluation.rmse_overall: [
        ("ibcf", 6, 1, 1, 4, sqrt(165 / 4), 5.75),
        ("ubcf", 6, 1, 1, 4, sqrt(202 / 4), 4.5),
    ],
    evaluation.error_by_user_activity: [
        ("ibcf", 0, 1, 2, sqrt(42.5), sqrt(42.5), 1),
        ("ibcf", 2, 1, 2, sqrt(40), sqrt(40), 0),
        ("ubcf", 0, 1, 2, 10, 10, 0),
        ("ubcf", 2, 1, 2, 1, 1, 1),
    ],
    evaluation.prediction_calibration: [
        ("ibcf", 1, 1, 1, 10, 9, 9),
        ("ibcf", 5, 1, 5, 9, 4, 4),
        ("ibcf", 10, 2, 10.5, 5.5, sqrt(34), sqrt(26.5)),
        ("ubcf", 2, 1, 2, 3, 1, 1),
        ("ubcf", 6, 1, 6, 8, 2, 2),
        ("ubcf", 8, 1, 8, 9, 1, 1),
        ("ubcf", 10, 1, 24, 10, 14, 0),
    ],
    evaluation.baseline_errors: [
        ("book_mean", 6, 4, sqrt(39 / 6), 13 / 6),
        ("global_mean", 6, 0, sqrt(39 / 6), 13 / 6),
        ("user_mean", 6, 3, sqrt(42 / 6), 14 / 6),
        ("user_plus_book", 6, 6, sqrt(42 / 6), 14 / 6),
    ],
    # The linear model fitted to the three early ratings predicts 29 for the late one.
    evaluation.model_blend: [(3, 1, -10 / 3, 4 / 3, 1 / 3, 14, 9, 19)],
    evaluation.ranking_quality: [
        ("ibcf", "factors", *expected_ranking_metrics(8, 3)),
        ("ibcf", "popularity", *expected_ranking_metrics(8, 6)),
        ("ubcf", "factors", *expected_ranking_metrics(2, 9)),
        ("ubcf", "popularity", *expected_ranking_metrics(8, 6)),
    ],
    evaluation.recommendation_coverage: [
        ("ibcf", 2, 12, 10, 10 / 12, 1 / 6, 0.2),
        ("ubcf", 2, 12, 10, 10 / 12, 1 / 6, 0.7),
    ],
    evaluation.model_list_overlap: [
        (n_shared, 2 * (n_shared == 8), 0) for n_shared in range(11)
    ],
    insights.book_rating_summary: [
        ("b05", "Unknown", 1, 1, 1, 0, 31 / 6),
        ("b10", "Unknown", 1, 7, 7, 0, 37 / 6),
        ("b11", "Unknown", 1, 4, 4, 0, 34 / 6),
        ("b12", "Dozen", 2, 9, 9, 1, 48 / 7),
    ],
    insights.user_rating_profile: [
        (1, True, 3, 3, 7, 4, 10, 8),
        (2, True, 1, 0, None, None, None, None),
        (3, False, 2, 2, 4.5, 1, 8, 10),
        (4, True, 0, 0, None, None, None, None),
    ],
    loading.filtered_table_reconciliation: [
        ("absent", True, 1, 1, 1, 0, 1),
        ("rated", False, 4, 2, 4, 4, 0),
        ("rated", True, 1, 1, 1, 2, 2),
        ("unrated", True, 1, 1, 1, 1, 1),
    ],
    loading.source_integrity_audit: [
        ("book_ratings", "null_isbn", 7, 0),
        ("book_ratings", "null_rating", 7, 0),
        ("book_ratings", "null_user", 7, 0),
        ("book_ratings", "rating_off_scale", 7, 0),
        ("book_ratings", "repeated_key", 7, 1),
        ("book_ratings", "unknown_book", 7, 2),
        ("book_ratings", "unknown_user", 7, 2),
        ("book_users", "null_user", 5, 1),
        ("book_users", "repeated_key", 5, 1),
        ("books", "conflicting_title", 4, 2),
        ("books", "null_isbn", 4, 1),
        ("books", "null_title", 4, 1),
        ("books", "repeated_key", 4, 1),
    ],
}


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("site")
    for table, rows in EXAMPLE_TABLES.items():
        write_table(data_dir, table, rows)
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_matches_expected_results(spark, site, job):
    assert collect_sorted_rows(job(spark, site)) == list(
        map(pytest.approx, EXPECTED_RESULTS[job])
    )
