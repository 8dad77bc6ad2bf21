"""A persistent table of current ratings, updated by merging batches of events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.events import (
    CHANGE_ORDER_COLUMNS,
    to_rating_changes,
    get_latest_changes,
)
from shelfwise.operators.sides import PAIR_KEY
from shelfwise.sources.changelog import Changelog, ChangelogTable
from shelfwise.sources.store import Store

RATINGS = ChangelogTable(
    "ratings",
    "user_id bigint, isbn string, book_rating bigint, event_id bigint, rated_at timestamp",
    key=tuple(PAIR_KEY),
    precedence=CHANGE_ORDER_COLUMNS,
)


class RatingsTable:
    """The latest rating for each user and book, by event time rather than arrival order.

    A merge writes only its own batch. Deletes are stored as tombstones (rows with a null rating),
    so a late-arriving older change cannot restore the rating. The result does not depend on
    arrival order, so replaying a batch is idempotent.
    """

    def __init__(self, store: Store) -> None:
        self.log = Changelog(store, [RATINGS])

    def start_from(self, history: DataFrame) -> None:
        """Seed the table with each pair's highest raw rating, unless it is already seeded.

        Any change event takes precedence over a seeded rating.
        """
        if self.log.has("start"):
            return
        by_pair = history.dropna(subset=[*PAIR_KEY, "book_rating"]).groupBy(*PAIR_KEY)
        initial_ratings = by_pair.agg(
            F.max("book_rating").alias("book_rating"),
            F.lit(None).cast("bigint").alias("event_id"),
            F.lit(None).cast("timestamp").alias("rated_at"),
        )
        with self.log.batch("start") as version:
            version.write(RATINGS.name, initial_ratings)

    def merge(self, events: DataFrame) -> None:
        """Apply a batch of events atomically."""
        with self.log.batch("merge") as version:
            version.write(RATINGS.name, get_latest_changes(to_rating_changes(events)))

    def read(self) -> DataFrame:
        """Return the current ratings, each with the event that set it, if any."""
        return self.log.read(RATINGS).dropna(subset="book_rating")
