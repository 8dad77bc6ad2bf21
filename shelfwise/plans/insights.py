"""Reporting jobs that aggregate ratings by book, user, country, age, author and work."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog, summaries, works
from shelfwise.plans.inputs import load_rated_pairs
from shelfwise.sources.tables import read_table, read_tables


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each filtered rating to its book title, in full, report-safe and shortened forms."""
    return catalog.ratings_with_titles(
        *read_tables(spark, data_dir, "filtered_ratings", "books")
    )


def book_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per book, with a damped mean that corrects for small samples."""
    books = read_table(spark, data_dir, "books")
    return summaries.summarize_books(load_rated_pairs(spark, data_dir), books)


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's activity and rating statistics, and how others rate the same books."""
    return summaries.build_user_profiles(
        *read_tables(spark, data_dir, "book_ratings", "book_users")
    )


def top_books_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most rated books in each of the users' countries."""
    users, books = read_tables(spark, data_dir, "book_users", "books")
    return summaries.top_books_by_country(
        load_rated_pairs(spark, data_dir), users, books
    )


def ratings_by_age_and_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by reader age and publication decade, with subtotals."""
    users, books = read_tables(spark, data_dir, "book_users", "books")
    return summaries.age_and_decade_cube(
        load_rated_pairs(spark, data_dir), users, books
    )


def author_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each author's catalogue, readership and ratings, with their most rated book."""
    books = read_table(spark, data_dir, "books")
    return summaries.summarize_authors(load_rated_pairs(spark, data_dir), books)


def edition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ratings across editions with the same title and author, counting each reader once."""
    editions = works.match_editions_exact(read_table(spark, data_dir, "books"))
    return summaries.summarize_works(load_rated_pairs(spark, data_dir), editions)


def fuzzy_work_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match editions of a work, allowing for accents, initials, subtitles and reissue markers."""
    return works.match_editions_fuzzy(read_table(spark, data_dir, "books"))


def fuzzy_work_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ratings across fuzzy-matched editions of a work, counting each reader once."""
    editions = fuzzy_work_matching(spark, data_dir)
    return summaries.summarize_works(load_rated_pairs(spark, data_dir), editions)
