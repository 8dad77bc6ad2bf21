"""Test shard sizes, independence from input partitioning, and sampling distributions."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import jobs
from shelfwise.llm.inputs import read_input
from shelfwise.llm.sharding import (
    draw_hypergeometric,
    sample_block_allocation,
    shuffle_into_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import collect_sorted_rows


def expected_shard_positions(n_rows, n_shards):
    return sorted((i % n_shards, i // n_shards) for i in range(n_rows))


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    population = np.array([3, 0, 5, 2])
    n_trials = 8_000
    sample_counts = Counter(
        tuple(draw_hypergeometric(rng, population, 4)) for _ in range(n_trials)
    )
    assert len(sample_counts) == 11
    for sample, count in sample_counts.items():
        probability = math.prod(map(math.comb, population, sample)) / math.comb(10, 4)
        assert count == pytest.approx(
            probability * n_trials, abs=4.5 * math.sqrt(probability * n_trials)
        )


@pytest.mark.parametrize("scale", [1, 10**10])
def test_separately_sampled_block_allocations_have_exact_marginals(scale):
    block_sizes = scale * np.array([7, 0, 30, 1, 12])
    cell_sizes = scale * np.array([17, 17, 16, 0])
    matrix = np.array(
        [
            sample_block_allocation(block, block_sizes, cell_sizes, seed=3)
            for block in range(5)
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == block_sizes).all() and (
        matrix.sum(axis=0) == cell_sizes
    ).all()


def test_shuffle_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(6_001).toDF("doc_id")
    shuffled_df = shuffle_into_shards(df, 3, rows_per_task=700)
    actual = collect_sorted_rows(shuffled_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row[1:3] for row in actual) == expected_shard_positions(6_001, 3)
    assert max(Counter(row[3] for row in actual).values()) <= 700
    rerun_df = shuffle_into_shards(df.repartition(5), 3, rows_per_task=700)
    assert collect_sorted_rows(rerun_df) == [row[:3] for row in actual]

    ids, shards, positions, _ = np.array(actual).T
    histogram, _ = np.histogramdd([ids, shards, positions], bins=(10, 3, 10))
    assert 200 < np.square(histogram - histogram.mean()).sum() / histogram.mean() < 350
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(1 / 3, abs=0.03)


@pytest.mark.parametrize("n_rows", [0, 2, 17])
def test_every_edge_case_row_is_assigned_a_shard_position(spark, n_rows):
    rows = [(None, None), (None, None), *enumerate(EDGE_CASE_TEXTS), (4, "one")][
        :n_rows
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "shard", "block", "draw", "cell", "place"
    )
    actual = collect_sorted_rows(shuffle_into_shards(docs_df, 4))
    assert [row[:-2] for row in actual] == collect_sorted_rows(docs_df.drop("shard"))
    assert sorted(row[-2:] for row in actual) == expected_shard_positions(n_rows, 4)


def test_shuffled_shards_job_outputs_every_document(spark, small_tables):
    docs = read_input(spark, small_tables, "documents").collect()
    actual = collect_sorted_rows(jobs.shuffled_shards(spark, small_tables))
    encoded_docs = [(doc.doc_id, doc.text.encode()) for doc in docs]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in encoded_docs
    ]
    assert [row[:4] for row in actual] == sorted(expected)
    assert sorted(row[4:6] for row in actual) == expected_shard_positions(len(docs), 40)


def test_null_and_skewed_ids_are_distributed_evenly_across_shards(spark):
    rows = [([None, 7, n][n % 3], f"text {n}") for n in range(1_200)]
    sharded_df = shuffle_into_shards(documents(spark, rows), 4)
    counts = Counter((row.doc_id, row.shard) for row in sharded_df.collect())
    assert all(
        70 < counts[doc_id, shard] < 130 for doc_id in (None, 7) for shard in range(4)
    )
