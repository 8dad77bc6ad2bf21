"""Loaders for the input datasets that multiple jobs share."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import cleaning, events
from shelfwise.sources.tables import read_table


def load_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rating history."""
    return read_table(spark, data_dir, "book_ratings")


def load_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the highest explicit rating for each non-null user-book pair."""
    return cleaning.get_rated_pairs(load_raw_ratings(spark, data_dir))


def load_cleaned_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the rated pairs whose user and book meet the minimum support."""
    return cleaning.clean_ratings(load_raw_ratings(spark, data_dir))


def new_ratings(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load the deduplicated explicit rating events received after the rating history."""
    return events.new_ratings(read_table(spark, data_dir, "rating_events"), *extra_cols)
