"""Clean the raw rating history for model training.

The order matters: dropping unrated rows first prevents a 0 from replacing an explicit rating, and
deduplicating before counting prevents duplicates from inflating support.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import skew_join
from shelfwise.operators.sides import (
    BOOK,
    PAIR_KEY,
    USER,
    Side,
    count_by,
    union_both_sides,
)
from shelfwise.sources.scratch import materialize

MIN_SUPPORT = 5


def filter_explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Keep explicit ratings; 0 marks an implicit interaction with no rating."""
    return ratings.filter(F.col("book_rating") > 0)


def aggregate_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the max, min and count of explicit ratings for each user-book pair."""
    return (
        filter_explicit_ratings(ratings)
        .groupBy(*PAIR_KEY)
        .agg(
            F.max("book_rating").alias("rating"),
            F.min("book_rating").alias("lowest_rating"),
            F.count("*").alias("n_rows"),
        )
    )


def get_max_ratings(ratings: DataFrame) -> DataFrame:
    """Return each pair's highest explicit ``rating``, including pairs with a null id."""
    return aggregate_duplicate_ratings(ratings).select(*PAIR_KEY, "rating")


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return each pair's highest explicit ``rating``, excluding pairs with a null id."""
    return get_max_ratings(ratings.dropna(subset=PAIR_KEY))


def get_interactions(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-book pairs with non-null ids, whether rated or not."""
    return ratings.select(*PAIR_KEY).dropna().distinct()


def get_supported_ids(
    pairs: DataFrame, side: Side, min_count: int = MIN_SUPPORT
) -> DataFrame:
    """Return the users or books with at least ``min_count`` pairs, counted as ``support``."""
    return count_by(pairs, side.key, "support").filter(F.col("support") >= min_count)


def filter_by_min_support(
    pairs: DataFrame, min_user: int = MIN_SUPPORT, min_book: int = MIN_SUPPORT
) -> DataFrame:
    """Keep the pairs whose user and book both meet their minimum support.

    Support is counted once, on the input, so a retained id can end up below the threshold. A pair
    with one null id counts toward its other id and is then dropped. ``pairs`` is read three times.
    """
    filtered = pairs
    for side, min_count in ((BOOK, min_book), (USER, min_user)):
        filtered = skew_join(
            filtered, get_supported_ids(pairs, side, min_count), side.key, "left_semi"
        )
    return filtered.select(*pairs.columns)


def clean_ratings(
    ratings: DataFrame, min_user: int = MIN_SUPPORT, min_book: int = MIN_SUPPORT
) -> DataFrame:
    """Materialize the highest explicit rating of each pair that meets the minimum support."""
    return materialize(
        filter_by_min_support(materialize(get_max_ratings(ratings)), min_user, min_book)
    )


def cast_ratings_to_float(ratings: DataFrame) -> DataFrame:
    """Cast ``rating`` to the 32-bit float used in training."""
    return ratings.withColumn("rating", F.col("rating").cast("float"))


def build_support_report(ratings: DataFrame, min_count: int = MIN_SUPPORT) -> DataFrame:
    """Report pair counts before and after filtering for users and books that meet ``min_count``."""
    pairs = materialize(get_max_ratings(ratings))
    filtered = materialize(filter_by_min_support(pairs, min_count, min_count))

    def build_side_report(side: Side) -> DataFrame:
        ids = get_supported_ids(pairs, side, min_count)
        counts = ids.join(count_by(filtered, side.key, "n_kept"), side.key, "left")
        return counts.select(side.text_id, "support", "n_kept").fillna({"n_kept": 0})

    return union_both_sides(build_side_report)
