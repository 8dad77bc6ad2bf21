"""Jobs that profile table sizes and data distributions."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import profile, sketches
from shelfwise.operators.cleaning import filter_explicit_ratings
from shelfwise.operators.events import filter_rate_events
from shelfwise.operators.reports import dated
from shelfwise.operators.sides import BOOK, USER
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_table, read_tables


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report table sizes, activity histograms, the most rated books and the most active users.

    The result is saved as ``report``, with the run date and source name.
    """
    users, books, ratings = read_tables(
        spark, data_dir, "book_users", "books", "filtered_ratings"
    )
    report = profile.build_profile_report(users, books, ratings)
    saved_report = Store(spark, output_dir).publish_table(
        "report", dated(report, data_dir)
    )
    return saved_report.select(*report.columns)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the users, books and filtered ratings tables."""
    users, books, ratings = read_tables(
        spark, data_dir, "book_users", "books", "filtered_ratings"
    )
    return profile.count_table_rows(
        {"users": users, "books": books, "ratings": ratings}
    )


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the number of filtered ratings per user."""
    return profile.activity_histogram(
        read_table(spark, data_dir, "filtered_ratings"), USER
    )


def book_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the number of filtered ratings per book."""
    return profile.activity_histogram(
        read_table(spark, data_dir, "filtered_ratings"), BOOK
    )


def top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten catalog books with the most filtered ratings, with ISBN and full title."""
    return profile.top_books(*read_tables(spark, data_dir, "filtered_ratings", "books"))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten users with the most filtered ratings."""
    return profile.top_users(read_table(spark, data_dir, "filtered_ratings"))


def activity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ratings held by the most active users and the most rated books."""
    return profile.compute_activity_concentration(
        read_table(spark, data_dir, "filtered_ratings")
    )


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct active users and books."""
    return sketches.estimate_distinct_activity(
        filter_rate_events(read_table(spark, data_dir, "rating_events"))
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of explicit rating counts per user and book to tune support thresholds."""
    ratings = filter_explicit_ratings(read_table(spark, data_dir, "book_ratings"))
    return sketches.activity_quantiles(ratings)


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and books that each account for at least 0.1% of rating rows."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "book_ratings"))
