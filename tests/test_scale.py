"""Test query plan properties that matter at cluster scale, using skewed data with a hot key."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import joins
from shelfwise.operators.followups import add_followup_stats
from shelfwise.operators.ranking import number_rows, with_running_totals, top_k
from shelfwise.operators.sides import count_by
from shelfwise.plans import insights, loading, preparation, serving
from shelfwise.session import settings
from shelfwise.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    query,
    collect_sorted_rows,
)
from tests.test_sql_agreement import get_reference_sql

# Simulate cluster scale on small data: disable auto-broadcast and split skewed partitions.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "37",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@pytest.fixture
def cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONFIG):
        yield spark


def generate_skewed_ratings(spark, n_rows):
    """Generate three ratings per user, one of which is always for the same hot-key ISBN."""
    return spark.range(0, n_rows, 1, 8).selectExpr(
        "id div 3 AS user_id",
        "if(id % 3 = 0, 'bestseller', string(pmod(hash(id), 20000))) AS isbn",
        "pmod(hash(id, 1), 10) + 1 AS rating",
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(cluster):
    ratings = generate_skewed_ratings(cluster, 90_000)
    joined = joins.skew_join(ratings, count_by(ratings, "isbn"), "isbn")
    assert "skew=true" in get_executed_plan(
        joined.groupBy("isbn").agg(F.max("user_id"), F.max("n"))
    )
    partition_sizes = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("n"), F.max("user_id"))
        .collect()
    )
    assert max(size for _, size, _ in partition_sizes) < 90_000 / 10


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.skew_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id"
        )


def test_counted_join_broadcasts_only_small_tables(cluster):
    left, right = cluster.range(10), cluster.range(5)
    for n_rows, expect_broadcast in ((5, True), (joins.BROADCAST_ROWS + 1, False)):
        plan = get_executed_plan(joins.counted_join(left, right, n_rows, "id"))
        assert ("Broadcast" in plan) == expect_broadcast


def test_top_k_applies_limit_before_shuffle(spark):
    top_ratings = top_k(
        generate_skewed_ratings(spark, 900), ["isbn"], [F.desc("rating"), "user_id"], 3
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(top_ratings))


def test_distributed_row_numbers_and_running_totals_match_window_functions(cluster):
    df = cluster.range(5_000).selectExpr(
        "id", "id % 3 AS kind", "pmod(hash(id), 7) AS n"
    )
    order_by = [F.desc("n"), "id"]
    numbered = number_rows(df, order_by, "position", group="kind")
    assert "SinglePartition" not in get_executed_plan(numbered)
    assert numbered.select(F.spark_partition_id()).distinct().count() > 3
    row_number = F.row_number().over(Window.partitionBy("kind").orderBy(*order_by))
    assert collect_sorted_rows(numbered) == collect_sorted_rows(
        df.withColumn("position", row_number - 1)
    )
    prefix_sum = F.sum("n").over(Window.orderBy(*order_by)) - F.col("n")
    assert collect_sorted_rows(
        with_running_totals(df, order_by, "n")
    ) == collect_sorted_rows(df.withColumn("before", prefix_sum))


def test_followup_stats_avoid_join_explosion_for_hot_user(spark):
    # A range join would emit more than a billion rows for this one user.
    events = spark.range(60_000).select(
        "id", F.lit(1).alias("user_id"), F.timestamp_seconds("id")
    )
    requests = events.toDF("request_id", "user_id", "requested_at")
    ratings = events.toDF("rating", "user_id", "rated_at")
    actual = add_followup_stats(requests, ratings, timedelta(seconds=40_000))
    n_ratings = F.least(F.lit(40_000), 60_000 - F.col("request_id"))
    expected_columns = {
        "n_ratings": n_ratings,
        "mean_rating": F.col("request_id") + (n_ratings - 1) / 2,
        "first_rated_at": F.col("requested_at"),
    }
    assert_same_rows(actual, requests.withColumns(expected_columns))


def test_predicate_pushdown_and_column_pruning(spark, small_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        ratings_plan = get_executed_plan(preparation.dedup_ratings(spark, small_tables))
        books_plan = get_executed_plan(
            insights.ratings_with_titles(spark, small_tables)
        )
    assert "GreaterThan(book_rating,0)" in ratings_plan
    assert "ReadSchema: struct<isbn:string,book_title:string>" in books_plan


@pytest.mark.parametrize(
    "job",
    [
        preparation.prepare_ratings,
        serving.recommend_unseen_books,
        serving.cold_start_recommendations,
    ],
)
def test_results_match_reference_sql_without_broadcast_joins(
    cluster, small_tables, job
):
    result = job(cluster, small_tables)
    assert_same_rows(result, query(small_tables, get_reference_sql(job)))
    assert not re.search("Cartesian|Broadcast", get_executed_plan(result))


def test_rating_status_is_not_recomputed(spark, odd_tables):
    assert "Join" not in get_executed_plan(
        loading.publish_clean_database(spark, odd_tables)
    )
