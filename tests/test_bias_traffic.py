"""Test that bias fitting does not rescan the ratings table on every iteration."""

from pyspark.sql import functions as F

from shelfwise.operators.biases import fit_biases


def test_ratings_are_scanned_once_for_mean_and_once_for_all_iterations(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def count_reads(rating):
        rows_read.add(1)
        return rating

    ratings_df = spark.range(0, 35, 1, 1).selectExpr(
        "id % 7 AS user_id", "string(id % 5) AS isbn"
    )
    biases = fit_biases(
        ratings_df.withColumn("rating", count_reads("user_id")), sweeps=2
    ).collect()
    assert len(biases) == 7 + 5 and rows_read.value == 2 * 35
