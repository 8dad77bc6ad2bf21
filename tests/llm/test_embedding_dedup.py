"""Tests for the statistical guarantees of binary codes and for embedding deduplication."""

import numpy as np
import pytest

from shelfwise.llm import jobs
from shelfwise.llm.binary_codes import LshBands, Quantizer
from shelfwise.llm.embedding_dedup import EmbeddingOptions, find_embedding_duplicates
from shelfwise.llm.inputs import read_input
from shelfwise.sources.tables import create_literal_df
from tests.support import collect_sorted_rows
from tests.test_structure import islands

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = islands(
        zip(*(ids[endpoints].tolist() for endpoints in np.nonzero(np.triu(adjacency))))
    )
    return sorted(
        (
            vec_id,
            n_links - 1,
            min(components[vec_id]),
            vec_id == min(components[vec_id]),
        )
        for vec_id, n_links in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    )


@pytest.mark.parametrize("cosine", [0.3, 0.98])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(cosine):
    rng = np.random.default_rng(1)
    vector = l2_normalize(rng.normal(size=(1, 21)))
    rotated = rotate_to_cosine(rng, vector, cosine)
    errors = []
    margins = []
    for seed in range(600):
        quantizer = Quantizer(21, seed)
        codes = quantizer.encode(vector), quantizer.encode(rotated)
        errors.append(quantizer.estimates(*codes).item() - cosine)
        margins.append(quantizer.margins(*codes, cosine, chance=0.02).item())
    assert abs(np.mean(errors)) < 4 * np.std(errors) / np.sqrt(len(errors))
    assert np.mean(np.add(errors, margins) < 0) <= 0.02
    assert np.mean(margins) < 5 * np.std(errors)


def test_lsh_bands_recall_similar_pairs_and_codes_prune_dissimilar_pairs():
    rng = np.random.default_rng(2)
    quantizer = Quantizer(64, 1)
    vectors = l2_normalize(rng.normal(size=(2_000, 64)))
    codes = quantizer.encode(vectors)
    similar_codes = quantizer.encode(rotate_to_cosine(rng, vectors, 0.98))
    bands = LshBands(quantizer.n_bits, 20, 0.98, chance=0.02, seed=1)
    assert (bands.keys(codes) == bands.keys(similar_codes)).any(axis=1).mean() > 0.97
    assert (bands.keys(codes) == bands.keys(similar_codes[::-1])).any(
        axis=1
    ).mean() < 0.002
    unrelated_codes = codes[:500], codes[500:1_000]
    upper_bounds = quantizer.estimates(*unrelated_codes) + quantizer.margins(
        *unrelated_codes, 0.98, 1e-6
    )
    assert (upper_bounds < 0.98).all()


@pytest.mark.parametrize(
    "options", [EmbeddingOptions(), EmbeddingOptions(bucket_rows=4, block_rows=32)]
)
def test_links_and_components_match_brute_force(spark, options):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(150, 33)))
    neighbors = rotate_to_cosine(
        rng, base_vectors, rng.choice([0.9799, 0.9801, 0.999], size=(150, 1))
    )
    dense_cluster = rotate_to_cosine(rng, np.tile(base_vectors[0], (150, 1)), 0.99)
    chain = [base_vectors[2]]
    for _ in range(30):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.985))
    vectors = np.vstack(
        [
            base_vectors,
            7 * neighbors,
            dense_cluster,
            chain,
            np.tile(dense_cluster[0], (60, 1)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    actual = find_embedding_duplicates(create_literal_df(spark, rows, SCHEMA), options)
    assert collect_sorted_rows(actual) == brute_force_dedup(rows)


def test_invalid_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 1.0], None), (31, [1.0, 1.0], None), (32, [1.0, 1.0, 0.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1.0, 1.0], 1),
        (1, [1e300, 1e300], 1),
        *[(2, [1e-300, 1e-300], 1)] * 2,
    ]
    df = create_literal_df(
        spark, rows, f"{SCHEMA}, digest string, cohort string, n_links string"
    )
    expected_valid = [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
    ]
    assert (
        collect_sorted_rows(find_embedding_duplicates(df))
        == expected_valid + expected_singletons
    )
    assert find_embedding_duplicates(df.limit(0)).count() == 0


def test_job_matches_brute_force(spark, small_tables):
    rows = read_input(spark, small_tables, "embeddings").collect()
    assert collect_sorted_rows(
        jobs.embedding_duplicates(spark, small_tables)
    ) == brute_force_dedup(rows)
