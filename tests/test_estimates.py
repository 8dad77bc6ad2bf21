"""Test sketch estimates against exact counts, and ML and fuzzy-matching jobs for output quality."""

from datetime import timedelta

import numpy as np
import pytest

from shelfwise.operators.segments import cluster_users
from shelfwise.operators.works import match_editions_fuzzy
from shelfwise.plans import (
    insights,
    live,
    preparation,
    profiling,
    serving,
)
from shelfwise.plans.inputs_sql import NEW_RATINGS, RATED_PAIRS
from shelfwise.sources.tables import SCHEMAS, create_literal_df
from tests.support import frame


def counts(data_dir, condition):
    return frame(
        data_dir,
        f"""
        SELECT kind, id, count(*) AS n FROM (
            SELECT unnest(['user', 'book']) AS kind, unnest([user_id::VARCHAR, isbn]) AS id
            FROM book_ratings WHERE {condition}
        ) WHERE id IS NOT NULL GROUP BY ALL
        """,
    )


def test_approx_distinct_activity_is_within_tolerance(spark, tables):
    events = frame(
        tables,
        """
        SELECT rated_at::DATE AS day, user_id::VARCHAR AS user_id, isbn FROM rating_events
        WHERE event_type = 'rate' AND rated_at IS NOT NULL
        """,
    )
    estimates = profiling.approx_distinct_activity(spark, tables).collect()
    assert len(estimates) == 3 * events["day"].nunique()
    for day, span, *approx_counts in estimates:
        start_day = day - timedelta({"day": 0, "week": 6, "to_date": 9999}[span])
        exact_counts = events[events["day"].between(start_day, day)][
            ["user_id", "isbn"]
        ].nunique()
        assert approx_counts == pytest.approx(list(exact_counts), rel=0.03)


def test_approx_activity_quantiles_are_within_rank_error(spark, tables):
    counts_by_kind = counts(tables, "book_rating > 0").groupby("kind")["n"]
    estimates = profiling.approx_activity_quantiles(spark, tables).collect()
    assert len(estimates) == 12
    for kind, permille, n_ids, max_count, estimate in estimates:
        n = counts_by_kind.get_group(kind)
        assert (n_ids, max_count) == (len(n), n.max()) and estimate in set(n)
        assert (
            (n < estimate).mean() - 0.0005
            <= permille / 1000
            <= (n <= estimate).mean() + 0.0005
        )


@pytest.mark.parametrize("folder", ["medium_tables", "odd_tables"])
def test_heavy_hitters_match_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    total = len(frame(data_dir, "FROM book_ratings"))
    exact_counts = counts(data_dir, "true")
    expected = exact_counts[exact_counts["n"] * 1000 >= total].assign(total=total)
    actual = profiling.approx_most_rated(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        expected.itertuples(index=False, name=None)
    )


def test_segments_are_compact_and_report_centroid_distances(spark, tables):
    users = frame(tables, "FROM user_factors WHERE model_name = 'ibcf'")
    users = users.merge(
        serving.user_taste_segments(spark, tables).toPandas(), validate="1:1"
    )
    vectors = np.stack(users["features"]).astype(float)
    segments = users["segment"].to_numpy()
    centroids = np.stack(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    assigned_distances = distances[np.arange(len(users)), segments]
    np.testing.assert_allclose(users["squared_distance"], assigned_distances, atol=1e-9)
    assert list(users["segment_size"]) == list(np.bincount(segments)[segments])
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.6 * np.square(vectors - vectors.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("n_distinct", [3, 8])
def test_each_distinct_vector_gets_a_segment_when_most_are_duplicates(
    spark, n_distinct
):
    rows = [
        (user, "m", [1.0, 0.001**user if user < n_distinct else 1.0])
        for user in range(400)
    ]
    segments = cluster_users(
        create_literal_df(spark, rows, SCHEMAS["user_factors"])
    ).toPandas()
    assert segments["segment"].nunique() == n_distinct and len(segments) == 400


def test_cold_start_model_beats_global_mean_baseline(spark, medium_tables):
    holdout = frame(
        medium_tables, f"WITH {NEW_RATINGS} SELECT isbn, rating FROM new_ratings"
    )
    holdout = holdout.merge(
        serving.cold_book_rating_model(spark, medium_tables).toPandas()
    )
    model_mse, baseline_mse = (
        np.square(holdout["rating"] - holdout[column]).mean()
        for column in ("predicted_rating", "overall_mean")
    )
    assert len(holdout) >= 300 and model_mse < baseline_mse


def test_every_unrated_book_gets_prediction_in_valid_range(spark, odd_tables):
    pairs = frame(odd_tables, f"WITH {RATED_PAIRS} FROM pairs")
    unrated_isbns = set(frame(odd_tables, "FROM books")["isbn"].dropna()) - set(
        pairs["isbn"]
    )
    predictions = serving.cold_book_rating_model(spark, odd_tables).toPandas()
    assert sorted(predictions["isbn"]) == sorted(unrated_isbns)
    assert predictions["predicted_rating"].between(1, 10).all()
    np.testing.assert_allclose(predictions["overall_mean"], pairs["rating"].mean())


def test_fuzzy_matching_groups_only_editions_of_same_work(spark):
    # Synthetic catalog entries; each inner list holds the editions of one work.
    works = [
        [
            ("The Salt Road", "Mira Søndal"),
            ("THÉ  SALT ROAD (Reissue)", "M. Sondal"),
            ("The Sált Road: A Novel", "Søndal, Mira"),
            ("The Salt Road [Paperback], revised edition", "Dr. Mira K. Sondal"),
        ],
        [("The Salt Road", "Ivo Brandt")],
        [
            ("Fog & Iron", "Ivo Brandt"),
            ('"Fog and Iron"; or, The Pilot', "Ivo Brandt, Jr."),
        ],
        [
            ("Tides: Spring", "Ivo Brandt"),
            ("Tides:\r\n Spring | Large type", "I. Brandt"),
        ],
        [("Tides: Autumn", "Ivo Brandt")],
        [
            ("Atlas (Maps, No. 1)", "Ivo Brandt"),
            ("Atlas (Maps #1) (Reissue)", "Ivo Brandt"),
        ],
        [("Atlas (Maps, No. 2)", "Ivo Brandt")],
        [("Atlas", "Ivo Brandt")],
        [("Globe", "Ivo Brandt")],
        [("Globe (Vol. 2)", "Ivo Brandt"), ("Globe: Second Volume", "Ivo Brandt")],
        [("Star Saga: Legacy: Betrayal", "Ivo Brandt")],
        [
            ("Star Saga: Legacy: Exile", "Ivo Brandt"),
            ("Star Saga - Legacy; Exile", "I. Brandt"),
        ],
        [("Chronicle (Book II)", "Ivo Brandt"), ("Chronicle, Book 02", "Ivo Brandt")],
        [
            ("Chronicle (Book III)", "Ivo Brandt"),
            ("Chronicle [III] (1999)", "Ivo Brandt"),
        ],
        [("Diary (Volume One)", "Ivo Brandt")],
        [("Diary (Volume Two)", "Ivo Brandt")],
        [("Diary (Volume Twenty)", "Ivo Brandt")],
        [
            ("Diary (Volume Twenty-One)", "Ivo Brandt"),
            ("Diary, vol. XXI", "Ivo Brandt"),
        ],
        [
            ("Salt Road", "Jana Holt"),
            ("Salt Road: A Novel", "Jana Holt"),
            ("Salt Road: A Mystery (Book Club Edition)", "Jana Holt"),
        ],
        [("Poems", "Jana Holt")],
        [("Poems", "Joel Holt")],
        [("Poems", "J. Holt")],
        [("Poems", None)],
        [("Poems", None)],
        [(None, "Ivo Brandt")],
        [("", "Ivo Brandt")],
    ]
    rows = [
        (f"{work_id}-{edition_id}", *entry)
        for work_id, entries in enumerate(works)
        for edition_id, entry in enumerate(entries)
    ]
    dirty_rows = [rows[0], ("0-0", None, None), (None, "The Salt Road", "Mira Søndal")]
    matched = match_editions_fuzzy(
        create_literal_df(spark, rows + dirty_rows, SCHEMAS["books"])
    ).collect()
    assert sorted(row.isbn for row in matched) == sorted(row[0] for row in rows)
    for row in matched:
        work_id = int(row.isbn.partition("-")[0])
        assert (row.work_isbn, row.n_editions) == (
            f"{work_id}-0",
            len(works[work_id]),
        ), row


def test_fuzzy_work_rollup_aggregates_ratings_across_editions(spark, tables):
    editions = insights.fuzzy_work_matching(spark, tables).toPandas()
    assert sorted(editions["isbn"]) == sorted(
        set(frame(tables, "FROM books")["isbn"].dropna())
    )
    ratings = frame(tables, f"WITH {RATED_PAIRS} FROM pairs").merge(editions)
    ratings_by_work = (
        ratings.groupby(["work_isbn", "user_id"])["rating"].max().groupby("work_isbn")
    )
    rollup = insights.fuzzy_work_rollup(spark, tables).toPandas().set_index("work_isbn")
    assert (
        rollup["n_editions"].to_dict() == editions["work_isbn"].value_counts().to_dict()
    )
    assert rollup["n_ratings"].sum() == len(ratings)
    assert rollup["mean_rating"].dropna().to_dict() == pytest.approx(
        ratings_by_work.mean().to_dict()
    )


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (profiling.approx_distinct_activity, 0),
        (profiling.approx_activity_quantiles, 0),
        (profiling.approx_most_rated, 0),
        (preparation.assign_folds, 0),
        (preparation.sample_users, 0),
        (live.stream_live_recommendations, 0),
        (serving.approx_recommend_all_users, 0),
        (serving.fold_in_new_users, 0),
        (serving.warm_start_refresh, 4),
        (serving.cold_book_rating_model, 0),
        (serving.user_taste_segments, 0),
        (insights.fuzzy_work_rollup, 0),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_tables, job, n_rows):
    assert len(job(spark, empty_tables).collect()) == n_rows
