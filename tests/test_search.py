"""Test blocked searches against brute force, with blocks small enough to cover every code path."""

import random

import numpy as np
import pytest

from shelfwise.operators import shortlists
from shelfwise.operators.factors import Factors
from shelfwise.operators.shelves import find_similar_shelves
from shelfwise.operators.shortlists import approx_recommend
from shelfwise.plans import serving
from shelfwise.plans.inputs_sql import SCORES
from shelfwise.sources.tables import create_literal_df
from tests.support import frame, query, collect_sorted_rows

PAIRS_SCHEMA = "user_id bigint, isbn string"


def generate_vectors(rng, ids, integer_valued):
    """Generate vectors with widely varying norms; about a third are identical and some are zero."""

    def random_vector():
        if integer_valued:
            return rng.integers(-2, 3, 6).astype(float).tolist()
        return (rng.normal(size=6) * rng.lognormal()).astype(np.float32).tolist()

    shared_vector = random_vector()
    return [
        (
            entity_id,
            model_name,
            [0.0] * 6 if i % 17 == 1 else random_vector() if i % 3 else shared_vector,
        )
        for model_name in ("one", "two")
        for i, entity_id in enumerate(ids)
    ]


def compute_hit_rate(recommendations, data_dir):
    scores = frame(data_dir, f"WITH {SCORES} FROM scores WHERE model_name = 'ubcf'")
    scores["rank"] = scores.groupby("user_id")["score"].rank(
        method="min", ascending=False
    )
    joined = recommendations.toPandas().merge(
        scores, on=["user_id", "isbn"], validate="one_to_one"
    )
    joined = joined.sort_values(
        ["user_id", "score_x", "isbn"], ascending=[True, False, True]
    )
    assert list(joined["place"]) == list(range(1, 11)) * scores["user_id"].nunique()
    np.testing.assert_allclose(joined["score_x"], joined["score_y"], atol=1e-12)
    return (joined["rank"] <= 10).mean()


def test_approx_recommendations_meet_target_hit_rate(spark, tables):
    assert (
        compute_hit_rate(serving.approx_recommend_all_users(spark, tables), tables)
        >= 0.9
    )


def test_approx_recommend_expands_undersized_shortlists(
    spark, medium_tables, monkeypatch
):
    lengths, original_fn = [], shortlists._shortlists
    monkeypatch.setattr(
        shortlists,
        "_shortlists",
        lambda *args: lengths.append(args[-1]) or original_fn(*args),
    )
    model = Factors.read(spark, medium_tables).only("ubcf")
    assert (
        compute_hit_rate(approx_recommend(model, first_length=20), medium_tables) >= 0.9
    )
    assert lengths[:2] == [20, 80] and lengths[-1] < model.books.count()


def test_finds_shelf_pairs_at_jaccard_threshold(spark):
    rows = [
        (2 * pair_id + user_offset, "bestseller" if book == 4 else f"{pair_id}-{book}")
        for pair_id in range(300)
        for user_offset in (0, 1)
        for book in range(4 * user_offset, 4 * user_offset + 12)
    ]
    similar_pairs = collect_sorted_rows(
        find_similar_shelves(create_literal_df(spark, rows, PAIRS_SCHEMA))
    )
    assert set(similar_pairs) <= {
        (2 * pair_id, 2 * pair_id + 1, 8, 0.5) for pair_id in range(300)
    }
    assert len(similar_pairs) >= 290
