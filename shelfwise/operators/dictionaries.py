"""Encode user and book ids as the dense integer indices that matrix factorization requires."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import cast_ratings_to_float
from shelfwise.operators.joins import skew_join
from shelfwise.operators.ranking import number_rows
from shelfwise.operators.sides import BOOK, SIDES, USER, Side, count_by
from shelfwise.session import run_concurrently
from shelfwise.sources.store import Store, Version

ENCODED = "encoded"


class UnknownIdError(ValueError):
    """Raised when a rating references a user or book that is missing from the dictionaries."""


def index_ids(
    ratings: DataFrame, side: Side, known: DataFrame | None = None
) -> DataFrame:
    """Index one side's ids from 0 by descending rating count, breaking ties by the id as a string.

    This matches the ordering of MLlib's ``StringIndexer``, but is stored as a table so the ids
    need not fit in one process. Entries in ``known`` are preserved and new ids are appended.
    """
    counts = count_by(ratings, side.key)
    if known is not None:
        counts = counts.join(known, side.key, "left_anti")
    order = [F.desc("n"), F.col(side.key).cast("string")]
    index = F.col("position") + (0 if known is None else known.count())
    numbered = number_rows(counts, order, "position")
    new_entries = numbered.select(side.key, index.cast("int").alias(side.index))
    return new_entries if known is None else known.unionByName(new_entries)


@dataclass(frozen=True)
class IdDictionaries:
    """The lookup tables ``(user_id, user_index)`` and ``(isbn, book_index)``."""

    users: DataFrame
    books: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> "IdDictionaries":
        """Index the users and books in cleaned ratings."""
        spark = ratings.sparkSession
        return cls(
            *run_concurrently(spark, lambda side: index_ids(ratings, side), SIDES)
        )

    @classmethod
    def load(cls, version: Version) -> "IdDictionaries":
        """Read dictionaries that were saved from :meth:`tables`."""
        return cls(*(version.read(f"{side.kind}_dictionary") for side in SIDES))

    def tables(self) -> dict[str, DataFrame]:
        """Return the dictionaries keyed by output table name."""
        return {f"{side.kind}_dictionary": self.of(side) for side in SIDES}

    def publish(self, store: Store) -> "IdDictionaries":
        """Overwrite the store's output with the dictionaries and return the persisted copy."""
        return IdDictionaries(*store.publish(**self.tables()).values())

    def of(self, side: Side) -> DataFrame:
        """Return the dictionary for ``side``."""
        return self.users if side == USER else self.books

    def extend(self, ratings: DataFrame) -> "IdDictionaries":
        """Add the new ids in ``ratings`` without changing existing indices."""

        def extend_side(side: Side) -> DataFrame:
            return index_ids(ratings, side, known=self.of(side))

        return IdDictionaries(
            *run_concurrently(ratings.sparkSession, extend_side, SIDES)
        )

    def look_up(self, ratings: DataFrame) -> DataFrame:
        """Add both indices, null if unmatched, and a ``status`` with the lookup result."""
        indexed = cast_ratings_to_float(ratings)
        for side in SIDES:
            indexed = skew_join(indexed, self.of(side), side.key, "left")
        status = (
            F.when(F.isnull(USER.key) | F.isnull(BOOK.key), "null_id")
            .when(F.isnull(USER.index), "unseen_user")
            .when(F.isnull(BOOK.index), "unseen_book")
            .otherwise(ENCODED)
        )
        return indexed.select(
            *ratings.columns, USER.index, BOOK.index, status.alias("status")
        )

    def encode(self, ratings: DataFrame) -> DataFrame:
        """Add both indices. A null or unseen id raises an error when an action evaluates them."""
        error = F.raise_error(F.concat(F.lit("A rating cannot be encoded: "), "status"))
        checked_indices = {side.index: F.coalesce(side.index, error) for side in SIDES}
        return self.look_up(ratings).withColumns(checked_indices).drop("status")
