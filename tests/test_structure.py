"""Test the iterative jobs against in-memory reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfwise.operators import cores, graph, least_squares
from shelfwise.operators.factors import Factors
from shelfwise.operators.sides import BOOK, SIDES, USER
from shelfwise.plans import serving
from shelfwise.plans.inputs import load_rated_pairs
from shelfwise.plans.inputs_sql import CLEANED_RATINGS, RATED_PAIRS
from shelfwise.session import settings
from shelfwise.sources.tables import create_literal_df
from tests.support import frame, collect_sorted_rows

RATED_PAIRS_SQL = f"WITH {RATED_PAIRS} FROM pairs"
CLEANED_RATINGS_SQL = f"WITH {CLEANED_RATINGS} FROM cleaned"
RATINGS_SCHEMA = "user_id bigint, isbn string, rating bigint"


def compute_k_core(pairs, k):
    while True:
        user_degrees, book_degrees = (
            Counter(pair[side] for pair in pairs) for side in (0, 1)
        )
        remaining = [
            pair
            for pair in pairs
            if user_degrees[pair[0]] >= k and book_degrees[pair[1]] >= k
        ]
        if len(remaining) == len(pairs):
            return sorted(remaining)
        pairs = remaining


def islands(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def load_factor_vectors(data_dir, side):
    rows = frame(data_dir, f"FROM {side.kind}_factors WHERE model_name = 'ibcf'")
    return {
        key: vector.astype(float)
        for key, vector in zip(rows[side.key], rows["features"])
    }


def solve_ridge_vectors(pairs, side, fixed_vectors):
    vectors = {}
    for key, rows in pairs.groupby(side.key):
        design_matrix = [
            *(fixed_vectors[other_key] for other_key in rows[side.other.key])
        ]
        design_matrix += list(np.sqrt(0.1 * len(rows)) * np.eye(20))
        vectors[key] = np.linalg.lstsq(design_matrix, [*rows["rating"], *[0] * 20])[0]
    return vectors


def test_k_core_completes_long_removal_cascade_incrementally(spark, monkeypatch):
    deltas, original_add = [], cores._DegreeDeltas.add
    monkeypatch.setattr(
        cores._DegreeDeltas,
        "add",
        lambda *args: (deltas.append(args[1]), original_add(*args)),
    )
    core_edges = [
        (user, isbn, 5) for user in (0, *range(100, 200)) for isbn in ("a", "b")
    ]
    chain_edges = [
        (user + offset, f"t{user}", 5) for user in range(50) for offset in (0, 1)
    ]
    assert collect_sorted_rows(
        cores.k_core(
            create_literal_df(spark, core_edges + chain_edges, RATINGS_SCHEMA), 2
        )
    ) == sorted(core_edges)
    deltas_df = spark.read.parquet(
        *(file for delta in deltas for file in delta.inputFiles())
    )
    # The support filter removes the first of the 100 chain edges; each iteration removes one more.
    assert len(deltas) == deltas_df.count() == 99


def test_k_core_matches_brute_force_on_sparse_random_graph(spark, monkeypatch):
    monkeypatch.setattr(cores, "_LISTED_NODES", 4)
    rng = random.Random(4)
    pairs = list({(rng.randrange(60), f"b{rng.randrange(60)}", 1) for _ in range(225)})
    assert collect_sorted_rows(
        cores.k_core(create_literal_df(spark, pairs, RATINGS_SCHEMA), 3)
    ) == compute_k_core(pairs, 3)


def test_finds_connected_components_of_long_chains(spark):
    rng = random.Random(5)
    random_nodes = rng.sample(range(1000, 2000), 300)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(random_nodes, random_nodes[1:]),
        (-1, -1),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(130)
    ]
    expected_roots = [
        (node, min(component)) for node, component in islands(edges).items()
    ]
    roots_df = graph.find_component_roots(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(roots_df) == sorted(
        (node, root) for node, root in expected_roots if node != root
    )


@pytest.mark.parametrize(
    ("job", "side"),
    [(serving.fold_in_new_users, USER), (serving.fold_in_new_books, BOOK)],
)
def test_fold_in(spark, tables, job, side):
    existing_vectors = load_factor_vectors(tables, side)
    fixed_vectors = load_factor_vectors(tables, side.other)
    pairs = frame(tables, RATED_PAIRS_SQL)
    pairs = pairs[
        ~pairs[side.key].isin(existing_vectors)
        & pairs[side.other.key].isin(fixed_vectors)
    ]
    rating_counts = Counter(pairs[side.key])
    expected = [
        (key, dimension, rating_counts[key], pytest.approx(weight, abs=1e-10))
        for key, vector in sorted(
            solve_ridge_vectors(pairs, side, fixed_vectors).items()
        )
        for dimension, weight in enumerate(vector)
    ]
    assert collect_sorted_rows(job(spark, tables)) == expected


def test_solve_vectors_matches_reference_when_ratings_span_tasks(spark, small_tables):
    user_factors_df = Factors.read(spark, small_tables).only("ibcf").users
    pairs_df = load_rated_pairs(spark, small_tables).join(
        user_factors_df, "user_id", "left_semi"
    )
    expected = solve_ridge_vectors(
        pairs_df.toPandas(), BOOK, load_factor_vectors(small_tables, USER)
    )
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_batch_conf):
        pairs_with_counts_df = least_squares.with_rating_counts(pairs_df, BOOK)
        vectors_df = least_squares.solve_vectors(
            pairs_with_counts_df, BOOK, user_factors_df, 0.1, ratings_per_slice=10
        )
    assert vectors_df.count() == len(expected)
    for isbn, _, vector in vectors_df.collect():
        np.testing.assert_allclose(vector, expected[isbn], atol=1e-10)


def test_warm_start(spark, tables, tmp_path):
    vectors = {side: load_factor_vectors(tables, side) for side in SIDES}
    pairs = frame(tables, RATED_PAIRS_SQL)
    pairs = pairs[
        pairs["user_id"].isin(vectors[USER]) & pairs["isbn"].isin(vectors[BOOK])
    ]
    expected = []
    for iteration in range(4):
        for side in (BOOK, USER) if iteration else ():
            vectors[side] |= solve_ridge_vectors(pairs, side, vectors[side.other])
        user_matrix, book_matrix = (
            np.array([vectors[side][key] for key in pairs[side.key]]) for side in SIDES
        )
        squared_errors = np.square(
            pairs["rating"] - (user_matrix * book_matrix).sum(axis=1)
        )
        loss = squared_errors.sum() + 0.1 * (
            np.square(user_matrix).sum() + np.square(book_matrix).sum()
        )
        expected.append((iteration, len(pairs), loss, np.sqrt(squared_errors.mean())))

    history_df = serving.warm_start_refresh(spark, tables, str(tmp_path))
    np.testing.assert_allclose(collect_sorted_rows(history_df), expected, rtol=1e-9)
    saved_factors = Factors.read(spark, str(tmp_path))
    for side in SIDES:
        assert saved_factors.of(side).count() == len(vectors[side])
        for key, _, vector in saved_factors.of(side).collect():
            np.testing.assert_allclose(vector, vectors[side][key], atol=1e-5)
