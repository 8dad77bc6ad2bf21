"""Test skewed inputs where one ID or one duplicated row makes up much of the table."""

import random
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from shelfwise.llm import near_dedup, sharding
from shelfwise.llm.copies import number_duplicates
from shelfwise.llm.mixing import plan_mix

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_duplicates_are_numbered_across_partitions(spark):
    df = spark.range(3_000).select(F.greatest("id", F.lit(2_989)).alias("value"))
    numbered_rows = (
        number_duplicates(df, 100).withColumn("task", F.spark_partition_id()).collect()
    )
    expected = [(2_989, duplicate_index, 2_990) for duplicate_index in range(2_990)]
    expected += [(value, 0, 1) for value in range(2_990, 3_000)]
    assert sorted(row[:3] for row in numbered_rows) == expected
    assert max(Counter(row.task for row in numbered_rows).values()) < 2_000


def test_only_identical_rows_count_as_duplicates(spark):
    noon = datetime(2020, 1, 1, 12)
    just_after_noon = datetime(2020, 1, 1, 12, microsecond=1)
    distinct_rows = [
        ("a", None, noon, {"k": 0.0}),
        (None, "a", noon, {"k": 0.0}),
        ("a", None, just_after_noon, {"k": 0.0}),
        ("a", None, noon, {"k": -0.0}),
        (None, None, None, None),
    ]
    schema = "first string, whole string, at timestamp, notes map<string, double>"
    df = spark.createDataFrame(distinct_rows * 2, schema)
    assert Counter(row[-2:] for row in number_duplicates(df).collect()) == {
        (0, 2): 5,
        (1, 2): 5,
    }
    assert number_duplicates(df.limit(0)).isEmpty()


def test_heavily_duplicated_row_is_distributed_across_blocks_and_shards(
    spark, monkeypatch
):
    max_block_sizes = []
    original_deal = sharding._deal

    def deal_spy(*args):
        blocked_df, block_sizes = original_deal(*args)
        max_block_sizes.append(block_sizes.max())
        return blocked_df, block_sizes

    monkeypatch.setattr(sharding, "_deal", deal_spy)
    df = spark.range(2_400).select(F.greatest("id", F.lit(799)).alias("doc_id"))
    for rows_per_task in (10_000, 200):
        sharded_rows = sharding.shuffle_into_shards(
            df, 4, rows_per_task=rows_per_task
        ).collect()
        assert sorted(row.doc_id for row in sharded_rows) == [
            max(i, 799) for i in range(2_400)
        ]
        assert sorted(row[1:] for row in sharded_rows) == [
            divmod(i, 600) for i in range(2_400)
        ]
        duplicates_per_shard = Counter(
            row.shard for row in sharded_rows if row.doc_id == 799
        )
        assert all(150 < duplicates_per_shard[shard] < 250 for shard in range(4))
    assert max_block_sizes[-1] < 300
    rerun_df = sharding.shuffle_into_shards(df.repartition(3), 4, rows_per_task=200)
    assert sorted(rerun_df.collect()) == sorted(sharded_rows)


def test_mix_meets_targets_with_null_ids_and_duplicate_rows(spark):
    null_id_rows = [(None, f"text number {i}", "unnamed") for i in range(500)]
    docs_df = spark.createDataFrame(
        null_id_rows + [(7, "always the same", "copies")] * 500, DOCUMENT_SCHEMA
    )
    weights_df = spark.createDataFrame(
        [("unnamed", 7.0), ("copies", 3.0)], ["source", "weight"]
    )
    plan_rows = plan_mix(docs_df, weights_df).collect()
    size_by_source = Counter()
    for row in plan_rows:
        size_by_source[row.source] += row.size * row.copies
    assert len(plan_rows) == 1_000
    assert size_by_source == {"unnamed": 2_100, "copies": 900}


def test_duplicate_ids_and_rows_do_not_multiply_comparisons(spark, monkeypatch):
    row_counts = []
    original_materialize = near_dedup.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(near_dedup, "materialize", materialize_spy)
    rng = random.Random(5)
    texts = [
        " ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(202)
    ]
    rows = [(0, text, "a") for text in texts[:200]]
    rows += [(i + 1, f"{text} more", "a") for i, text in enumerate(texts[:200])]
    rows += [(300, texts[200], "a")] * 300 + [(301, f"{texts[200]} more", "a")]
    docs_df = spark.createDataFrame([*rows, (400, texts[201], "a")], DOCUMENT_SCHEMA)
    cluster_by_doc_id = dict(
        near_dedup.cluster_near_duplicates(docs_df)
        .select("doc_id", "class_id")
        .collect()
    )
    assert cluster_by_doc_id == dict.fromkeys(range(201), 0) | {
        300: 300,
        301: 300,
        400: 400,
    }
    assert max(row_counts) <= docs_df.count()
