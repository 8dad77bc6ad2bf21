"""Test that a hot join key is spread across tasks well below the AQE skew-join threshold."""

from pyspark.sql import functions as F

from shelfwise.operators import joins
from tests.support import assert_same_rows
from tests.test_scale import generate_skewed_ratings


def test_balanced_join_salts_hot_key_and_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1_000)
    ratings = generate_skewed_ratings(spark, 24_000)
    books = (
        ratings.select("isbn").distinct().withColumn("copy", F.explode(F.lit([1, 2])))
    )
    joined = joins.balanced_join(
        ratings, books, "isbn", "user_id", joins.estimate_task_count(ratings)
    )
    assert_same_rows(joined, ratings.join(books, "isbn"))
    partition_sizes = (
        joined.filter("copy = 1").groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(size for _, size in partition_sizes) < 2_000
