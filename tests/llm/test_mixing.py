"""Tests for source mixing: hand-computed targets, sample sizes and inclusion probabilities."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import jobs
from shelfwise.llm.inputs import read_input
from shelfwise.llm.mixing import assign_round_robin_weights, plan_mix, explode_copies
from shelfwise.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def create_weights_df(spark, weights):
    return create_literal_df(spark, weights.items(), "source string, weight double")


def assert_near_targets(rows):
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        sizes = [len(WORD_PATTERN.findall(row.text or "")) for row in source_rows]
        assert [row["size"] for row in source_rows] == sizes and source_rows[
            0
        ].source_size == sum(sizes)
        sampled_size = sum(row["size"] * row.copies for row in source_rows)
        assert abs(sampled_size - source_rows[0].target) <= max(sizes) / 2
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "🌙", "\uffff", "", "b"]
    docs = documents(spark, [(n, "", source) for n, source in enumerate(sources)])
    expected = {"": 5, "B": 2, "b": 1, "\uffff": 5, "🌙": 2, None: 1}
    assert dict(assign_round_robin_weights(docs, (5, 2, 1)).collect()) == expected


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of 2,000 words, "tiny" is capped at 30 first; "small" hits 600 only after redistribution.
    counts = {"tiny": 1, "small": 20, "large": 129, None: 40, "unweighted": 10}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "word " * 10, source) for n, source in enumerate(sources)] + [
        (-1, None, "blank")
    ]
    weights = create_weights_df(
        spark, {"tiny": 5, "small": 2, "large": 1, None: 1, "blank": 5, "no": 9}
    )
    plan_df = plan_mix(documents(spark, rows), weights)
    actual = plan_df.collect()
    targets = {
        "tiny": 30,
        "small": 600,
        "large": 685,
        None: 685,
        "unweighted": 0,
        "blank": 0,
    }
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert_near_targets(actual)
    copies = [(row.doc_id, copy) for row in actual for copy in range(row.copies)]
    assert collect_sorted_rows(
        explode_copies(plan_df).select("doc_id", "copy")
    ) == sorted(copies)


def test_fixed_size_sample_is_proportional_to_importance(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a' AS source", "id % 4 + 1 AS merit"
    )
    options = {"share": 0.25, "size": F.lit(1), "importance": F.col("merit")}
    plan_df = plan_mix(docs, create_weights_df(spark, {"a": 1}), **options)
    sample_counts = dict(plan_df.groupBy("merit").sum("copies").collect())
    assert sum(sample_counts.values()) == 5_000
    assert sample_counts == pytest.approx(
        {1: 500, 2: 1_000, 3: 1_500, 4: 2_000}, abs=100
    )


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randrange(99), rng.choice(["a", "a", "b", None]))
        for n in range(300)
    ]
    rows += [(None, text, "b") for text in EDGE_CASE_TEXTS] + rows[:5]
    docs = add_conflicting_columns(
        documents(spark, rows), "size", "copies", "weight", "stratum", "draw"
    )
    weights = create_weights_df(spark, {"a": 1, "b": 5, None: 2})
    first, second = (plan_mix(docs.repartition(n), weights).collect() for n in (1, 7))
    assert Counter(first) == Counter(second)
    assert Counter(row[:3] for row in first) == Counter(rows)
    assert {(row.weight, row.stratum, row.draw) for row in first} == {("own",) * 3}


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_round_robin_weights(docs, (1,))).count() == 0


def test_job_meets_targets_within_tolerance(spark, medium_tables):
    docs = read_input(spark, medium_tables, "documents")
    rows = jobs.source_mix(spark, medium_tables).join(docs, "doc_id").collect()
    assert_near_targets(rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert all(row.taken == row.copies * row["size"] <= 3 * row["size"] for row in rows)
