"""Maintain each day's most-rated books, updating past days when late ratings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.dates import utc_day
from shelfwise.operators.catalog import with_titles
from shelfwise.operators.events import new_ratings
from shelfwise.operators.joins import counted_join
from shelfwise.operators.profile import TOP_N
from shelfwise.operators.ranking import top_k
from shelfwise.sources.changelog import Changelog, ChangelogTable
from shelfwise.sources.scratch import materialize
from shelfwise.sources.store import Store, Version
from shelfwise.streaming.running import write_stream_to_changelog

DAILY_TOP_BOOKS = ChangelogTable(
    "daily_top_books",
    "rated_day date, place int, isbn string, title string, n_ratings bigint, mean_rating double",
    key=("rated_day", "place"),
)


def start(
    events: DataFrame,
    books: DataFrame,
    store: Store,
    every: str | None = None,
    n: int = TOP_N,
) -> list[StreamingQuery]:
    """Count ratings per day and book in streaming state and upsert the top N of affected days.

    Counts only increase, so a day's new top N is a subset of its previous top N and the updated
    books. The catalog is filtered to the top books as it is scanned.
    """
    changelog = Changelog(store, [DAILY_TOP_BOOKS])
    ratings = new_ratings(events.dropna(subset="rated_at"), "rated_at")
    counts = ratings.groupBy(utc_day("rated_at").alias("rated_day"), "isbn").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        previous_top = changelog.read(DAILY_TOP_BOOKS).join(
            batch_df.select("rated_day").distinct(), "rated_day"
        )
        unchanged = previous_top.join(batch_df, ["rated_day", "isbn"], "left_anti")
        candidates = batch_df.unionByName(unchanged.select(*batch_df.columns))
        top_books = materialize(
            top_k(candidates, ["rated_day"], [F.desc("n_ratings"), "isbn"], n)
        )
        catalog = counted_join(
            books, top_books.select("isbn"), top_books.count(), "isbn", "left_semi"
        )
        DAILY_TOP_BOOKS.write(version, with_titles(top_books, catalog))

    return write_stream_to_changelog(
        counts, changelog, process_batch, every, output_mode="update"
    )


def read(store: Store) -> DataFrame:
    """Return the current top books for each day."""
    return Changelog(store, [DAILY_TOP_BOOKS]).read(DAILY_TOP_BOOKS)
