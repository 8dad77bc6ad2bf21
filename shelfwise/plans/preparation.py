"""Jobs that clean, encode and split the ratings for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog, cleaning, matrix, quality, splits
from shelfwise.operators.dictionaries import (
    ENCODED,
    IdDictionaries,
    UnknownIdError,
    index_ids,
)
from shelfwise.operators.events import (
    deduplicate_feed,
    filter_explicit_events,
    filter_rate_events,
)
from shelfwise.operators.sides import BOOK, PAIR_KEY, SIDES, USER, union_both_sides
from shelfwise.plans.inputs import load_cleaned_ratings, load_raw_ratings
from shelfwise.sources.scratch import materialize
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_table, read_tables


def prepare_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the ratings and encode users and books as dense indices, saving the dictionaries."""
    ratings = load_cleaned_ratings(spark, data_dir)
    dictionaries = IdDictionaries.fit(ratings).publish(Store(spark, output_dir))
    return dictionaries.encode(ratings).select(
        *PAIR_KEY, USER.index, BOOK.index, "rating"
    )


def extend_id_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add users and books that reach minimum support with new events, preserving existing indices.

    The first run saves dictionaries fitted on the historical ratings. ``is_new`` flags the ids
    added since that initial version.
    """
    history, events = read_tables(spark, data_dir, "book_ratings", "rating_events")
    store = Store(spark, output_dir)
    if not store.versions():
        IdDictionaries.fit(cleaning.clean_ratings(history)).publish(store)
    original = IdDictionaries.load(store.versions()[0])
    original_counts = {side: original.of(side).count() for side in SIDES}

    current_ratings = cleaning.clean_ratings(
        history.union(filter_rate_events(events).select(*history.columns))
    )
    extended = (
        IdDictionaries.load(store.latest()).extend(current_ratings).publish(store)
    )
    return union_both_sides(
        lambda side: extended.of(side).select(
            side.text_id,
            F.col(side.index).alias("idx"),
            (F.col(side.index) >= original_counts[side]).alias("is_new"),
        )
    )


def encode_new_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dictionary_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Encode incoming ratings, writing valid rows to ``encoded`` and the rest to ``quarantine``.

    Dictionaries are loaded from ``dictionary_dir`` if given, otherwise fitted on the historical
    ratings. With ``strict``, a null or unseen id fails the job before any output is written.
    """
    events = filter_explicit_events(read_table(spark, data_dir, "rating_events"))
    if dictionary_dir:
        dictionaries = IdDictionaries.load(Store(spark, dictionary_dir).latest())
    else:
        dictionaries = IdDictionaries.fit(load_cleaned_ratings(spark, data_dir))
    new_ratings = deduplicate_feed(events.select("event_id", *PAIR_KEY, "rating"))
    ratings = materialize(dictionaries.look_up(new_ratings))

    is_encoded = F.col("status") == ENCODED
    if strict and (rejected_row := ratings.filter(~is_encoded).first()):
        raise UnknownIdError(
            f"Event {rejected_row['event_id']} has the status {rejected_row['status']}"
        )
    Store(spark, output_dir).publish(
        encoded=ratings.filter(is_encoded).drop("status"),
        quarantine=ratings.filter(~is_encoded),
    )
    return ratings.select("event_id", USER.index, BOOK.index, "rating", "status")


def dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate explicit ratings by user and book, reporting the max, min and row count."""
    return cleaning.aggregate_duplicate_ratings(load_raw_ratings(spark, data_dir))


def supported_users_and_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users and books that meet minimum support, with counts before and after filtering."""
    return cleaning.build_support_report(load_raw_ratings(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, users and books remaining after each cleaning step."""
    return quality.build_cleaning_funnel(load_raw_ratings(spark, data_dir))


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare support thresholds by retained counts and rating matrix density."""
    return quality.sweep_support_thresholds(load_raw_ratings(spark, data_dir))


def indexed_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the lookup table from book index to ISBN and title, used to decode model output."""
    books = read_table(spark, data_dir, "books")
    lookup = catalog.indexed_catalog(
        books, index_ids(load_cleaned_ratings(spark, data_dir), BOOK)
    )
    return Store(spark, output_dir).publish_table("indexed_catalog", lookup)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign the cleaned ratings to five folds, stratified by user."""
    return splits.assign_folds(
        cleaning.cast_ratings_to_float(load_cleaned_ratings(spark, data_dir))
    )


def fold_membership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the users in each fold's training and test sets, with their rating counts."""
    membership = splits.fold_membership(load_cleaned_ratings(spark, data_dir))
    return Store(spark, output_dir).publish_table("fold_membership", membership)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the cleaned ratings into about 80% training and 20% test data."""
    return splits.random_split(
        cleaning.cast_ratings_to_float(load_cleaned_ratings(spark, data_dir))
    )


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of 500 users from the cleaned ratings."""
    return splits.sample_users(index_ids(load_cleaned_ratings(spark, data_dir), USER))


def rating_matrix_sparse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the user-by-book matrix of raw ratings in sparse coordinate (COO) format."""
    entries = matrix.sparse_matrix(load_raw_ratings(spark, data_dir))
    return Store(spark, output_dir).publish_table("rating_matrix", entries)


def rating_matrix_wide(
    spark: SparkSession, data_dir: str, n_books: int = 10
) -> DataFrame:
    """Pivot the raw ratings to one row per user, with columns for the most rated books."""
    entries = materialize(matrix.sparse_matrix(load_raw_ratings(spark, data_dir)))
    isbn_by_rank = dict(enumerate(matrix.fullest_columns(entries, n_books), start=1))
    isbn_by_column = {
        f"book_{rank}": isbn_by_rank.get(rank) for rank in range(1, n_books + 1)
    }
    return matrix.wide_matrix(entries, isbn_by_column)
