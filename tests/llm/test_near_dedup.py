"""Test ProbMinHash collision rates and compare near-duplicate clusters with brute force."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import jobs
from shelfwise.llm.inputs import read_input
from shelfwise.llm.linking import find_connected_components
from shelfwise.llm.near_dedup import (
    NearDuplicateOptions,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shelfwise.llm.prob_minhash import Shingles
from shelfwise.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tests.test_structure import islands


def compute_weighted_shingles(text, width=5):
    words = WORD_PATTERN.findall((text or "").lower())
    starts = range(max(1, len(words) - width + 1))
    counts = Counter(tuple(words[start : start + width]) for start in starts)
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    if x.keys().isdisjoint(y):
        return 0
    pairs = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        n_i / sum(n_j * max(x_j / x_i, y_j / y_i) for (x_j, y_j), n_j in pairs.items())
        for (x_i, y_i), n_i in pairs.items()
        if x_i and y_i
    )


def brute_force_dedup(rows):
    shingles = {doc_id: compute_weighted_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9
    ]
    clusters = islands([*zip(shingles, shingles), *edges])
    return sorted(
        (doc_id, min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def repetitive_texts():
    rng = random.Random(1)
    word_weights = ([rng.random() ** 4 for _ in range(6)] for _ in range(10))
    texts = [
        " ".join(rng.choices("abcdef", weights, k=rng.randint(2, 300)))
        for weights in word_weights
    ]
    return [*texts, "a", ""]


def test_similarity_and_upper_bound_are_consistent_with_probability_jaccard(
    repetitive_texts,
):
    shingles = Shingles.of(pa.array(repetitive_texts), 2)
    weights = [compute_weighted_shingles(text, 2) for text in repetitive_texts]
    for i, x in enumerate(weights):
        expected = [probability_jaccard(x, y) for y in weights]
        assert [shingles.similarity(i, j) for j in range(12)] == pytest.approx(expected)
        assert (shingles.ceilings(i, np.arange(12)) >= np.array(expected) - 1e-12).all()


def test_sketch_collision_rate_approximates_similarity(repetitive_texts):
    shingles = Shingles.of(pa.array(repetitive_texts), 2)
    sketches = shingles.sketch(4_096, seed=1)
    for i, j in combinations(range(12), 2):
        collision_rate = np.mean(sketches[i] == sketches[j])
        assert collision_rate == pytest.approx(shingles.similarity(i, j), abs=0.03)
    single_doc_sketches = Shingles.of(pa.array(repetitive_texts[3:4]), 2).sketch(
        4_096, seed=1
    )
    assert (single_doc_sketches[0] == sketches[3]).all()


@pytest.mark.parametrize(
    "options", [NearDuplicateOptions(), NearDuplicateOptions(block_docs=16)]
)
def test_clusters_match_brute_force(spark, options):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(60, 200)) for _ in range(60)]
    texts += [apply_random_edits(rng, text, rng.randint(1, 5)) for text in texts]
    frequent_text, chained_text = generate_text(rng, 150), generate_text(rng, 120)
    texts += [
        apply_random_edits(rng, frequent_text, rng.randint(0, 5)) for _ in range(120)
    ]
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 2) for _ in range(30)
    ]
    texts += [f"{frequent_text[:600]} {generate_text(rng, 20)}" for _ in range(30)]
    words = generate_text(rng, 104).split()
    texts += [
        " ".join(words),
        " ".join(words[:84]).upper(),
        " ".join(words[21:]),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    clusters_df = cluster_near_duplicates(documents(spark, rows), options)
    assert collect_sorted_rows(clusters_df.drop("n_rows")) == brute_force_dedup(rows)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 150_000)
    short_text = generate_text(rng, 50)
    expected = [
        (None, short_text, None),
        (None, short_text, None),
        (1, long_text, "a"),
        (3, short_text, "a"),
    ]
    rows = [
        *expected,
        (2, apply_random_edits(rng, long_text, 900), "b"),
        (3, short_text, "a"),
        (4, short_text, "b"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "kept", "load", "class_id"
    )
    actual = collect_sorted_rows(drop_near_duplicates(docs_df))
    assert [row[:3] for row in actual] == expected and {row[3:] for row in actual} == {
        ("own",) * 7
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges_df = create_literal_df(spark, edges, "a long, b long").repartition(6)
    roots = [
        (node, min(component))
        for node, component in islands(edges).items()
        if node != min(component)
    ]
    assert collect_sorted_rows(
        find_connected_components(edges_df, links_per_task=50)
    ) == sorted(roots)


def test_near_duplicates_job_matches_brute_force(spark, small_tables):
    rows = (
        read_input(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    expected = brute_force_dedup(rows)
    assert collect_sorted_rows(jobs.near_duplicates(spark, small_tables)) == expected
    assert not all(is_kept for *_, is_kept in expected)
