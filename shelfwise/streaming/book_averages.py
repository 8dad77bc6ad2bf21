"""Maintain each book's rating count and mean as ratings are added, updated and deleted."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.events import to_rating_changes
from shelfwise.operators.sides import PAIR_KEY
from shelfwise.sources.changelog import Changelog, ChangelogTable
from shelfwise.sources.store import Store
from shelfwise.streaming.running import ARRIVALS, write_stream_to_changelog
from shelfwise.streaming.state import (
    BEFORE_THE_FEED,
    LATEST_FIRST,
    fold_by_key,
    leading_rows,
)

BOOK_TOTALS = ChangelogTable(
    ARRIVALS, "isbn string, n_ratings bigint, total decimal(38,0)", key=("isbn",)
)


def start(
    events: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Track the latest change per user-book pair in streaming state and sum the deltas by book.

    Duplicate and stale events leave a pair's state unchanged, so there is no need to deduplicate
    by event ID.
    """
    changes = to_rating_changes(events).select(
        *PAIR_KEY,
        F.unix_micros("rated_at").alias("at"),
        "event_id",
        F.greatest("book_rating", F.lit(0)).alias("rating"),
    )
    deltas = fold_by_key(
        changes,
        PAIR_KEY,
        partial(leading_rows, key=PAIR_KEY, order=LATEST_FIRST),
        _update_rating_state,
        state_schema="at bigint, event_id bigint, rating bigint",
        output_schema="n_ratings bigint, total bigint",
    )
    totals = deltas.groupBy("isbn").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum(F.col("total").cast("decimal(28,0)")).alias("total"),
    )
    return write_stream_to_changelog(
        totals, Changelog(store, [BOOK_TOTALS]), None, every, output_mode="update"
    )


def read(store: Store) -> DataFrame:
    """Return ``isbn``, ``n_ratings`` and ``mean_rating`` for books that currently have ratings."""
    totals = (
        Changelog(store, [BOOK_TOTALS]).read(BOOK_TOTALS).filter(F.col("n_ratings") > 0)
    )
    mean = F.col("total").cast("double") / F.col("n_ratings")
    return totals.select("isbn", "n_ratings", mean.alias("mean_rating"))


def _update_rating_state(
    standing: tuple | None, changes: Iterator[tuple]
) -> tuple[tuple, tuple | None]:
    standing = standing or (BEFORE_THE_FEED, 0, 0)
    latest = max(standing, *changes)
    old, new = standing[-1], latest[-1]
    return latest, ((new > 0) - (old > 0), new - old) if new != old else None
